"""Complete jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from that folder
and returns a DataFrame. Jobs that write keep their outputs and checkpoints under the
session's shared work folder (see ``strandline.session``).
"""
