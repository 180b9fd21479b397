"""Jobs: each builds a report or table from the inputs and, where it is a
saved report, writes it.  Job functions take ``(spark, data_dir, ...)``."""
