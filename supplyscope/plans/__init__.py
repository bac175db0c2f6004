"""Jobs that read one data folder and run the operators.

Every public job takes ``(spark, data_dir)``: the folder holding the input
tables as ``<name>.parquet``. Jobs that publish or persist write below the
shared folder the session names (see ``supplyscope.session``), in a
sub-folder per input folder so that two datasets never mix.
"""
