"""Conversion of folders of pipe-delimited `.tbl` files to headerless CSV."""
