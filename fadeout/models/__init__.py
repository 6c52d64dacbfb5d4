"""Training, selection and evaluation of churn models with MLlib.

A *feature matrix* has ``user_id``, the binary (0/1) label ``churned`` and any number of feature columns.
"""
