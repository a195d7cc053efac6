"""Jobs that read and write warehouse tables: cycles, promotion, repair, rebuild and serving tables.

Library functions take DataFrames and folders; ``plans.queries`` binds them to a folder of source
tables for ad-hoc runs.
"""
