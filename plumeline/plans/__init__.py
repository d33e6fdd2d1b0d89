"""Jobs over a folder of fleet tables: each takes ``(spark, folder)`` and returns a DataFrame.

They compose the operators into the pipeline's products. Jobs that write
(stores, archive, extracts) write into a fresh run folder under the shared
checkpoint folder and return what they read back.
"""
