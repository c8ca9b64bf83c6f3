"""Jobs: each function runs one analysis over the tables in a folder.

Every job takes ``(spark, folder)`` plus optional parameters and returns
a DataFrame; jobs that must write (text results, stored stages) write
under the session's shared folder and return what they wrote, read back.
"""
