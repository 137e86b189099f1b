"""DataFrame transformations that turn till rows into printed reports.

A drawer is identified by ``(store, dt, ws)``. Strings are compared exactly, duplicate rows are counted, and rows
without a workstation belong to no drawer. Every operator processes all stores, days and workstations at once.
"""
