"""Pipeline jobs. Each takes a ``Warehouse``, which defines its input and output locations.

Each job runs in a single transaction, so it can be interrupted at any point and safely rerun.
Functions named ``load_...`` are job stages and run inside their caller's transaction.
"""
