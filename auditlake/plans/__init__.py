"""Plans: job entry points that take a Spark session and a data folder.

A plan reads the folder's tables and never modifies them. A plan that writes uses an isolated
warehouse under ``spark.checkpoint.dir`` and returns what it reads back, so plans also serve as dry
runs and as worked examples.

Each package defines its plans in ``plans.py`` and their reference queries in ``sql/<plan>.sql``.
This package contains the shared helpers and the individual steps that plans are built from.
"""
