"""Silver layer: clean the source files from four agencies into ten typed tables, with one module per agency."""
