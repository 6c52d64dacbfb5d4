"""PySpark churn analytics for a music service's event log.

``sources`` reads and writes data, ``operators`` transforms DataFrames, ``models`` trains and evaluates
classifiers, ``plans`` and ``streaming`` compose them into end-to-end jobs, and ``queries`` runs any of
these on a directory of tables.
"""
