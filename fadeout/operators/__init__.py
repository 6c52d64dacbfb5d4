"""DataFrame-to-DataFrame transformations of the event log and the feature matrix.

Parameters named ``log`` take the raw log. Parameters named ``events`` take the cleaned log returned by
:func:`fadeout.operators.cleaning.clean_events`. String comparisons are always exact, and
duplicate rows are counted separately unless an operator documents otherwise.
"""
