"""The loan book, and every stage of the mart as a query of its own.

A query takes a session and a source: a folder of source tables, or a `LoanBook` for other settings.
"""
