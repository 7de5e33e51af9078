"""Training-corpus operators: search, de-duplication, scoring, cleaning, formatting, mixing and packing.

Each module holds one operator with its general interface and the job that
applies it to the tables of a folder.  Nothing outside this package imports it.
"""
