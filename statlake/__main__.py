import sys

from statlake.cli import main

sys.exit(main())
