"""Writers for output folders, incremental tables, prediction files and JSON summaries."""
