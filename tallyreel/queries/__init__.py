"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the tables defined in :mod:`tallyreel.sources.catalog`. Queries expressible in
plain SQL have an equivalent DuckDB SQL constant next to the function, and tests compare the two.

Jobs that persist tables also take an output ``folder``, which defaults to a new directory in shared
storage. Rerunning with the same folder resumes from the work already completed there.
"""
