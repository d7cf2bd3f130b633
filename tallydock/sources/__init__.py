"""Data sources: typed Parquet tables, directories of text files, and directories archived as tables."""
