"""Load SQL dumps from the extraction bots into the landing table and audit its contents."""
