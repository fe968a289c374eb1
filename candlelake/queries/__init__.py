"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that write data use a new shared scratch folder that lasts as long as the application. To
keep the output, call the job in ``candlelake.plans`` or ``candlelake.streaming`` with your own path.
Most queries have an accompanying ``.sql`` file with the equivalent DuckDB SQL.
"""
