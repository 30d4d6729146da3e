"""DataFrame operators for panel data: entities observed over integer periods.

These operators contain no basketball-specific logic. Columns are passed by name and must be plain SQL identifiers.
Missing values must be null; apply `columns.nan_to_null` first if the data may contain NaN.
"""
