"""Jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

The jobs compose the operators into the workload's stages (preparation,
exploration, diagnostics, baselines, issued-forecast scoring, features and
models). Jobs whose stage writes tables write them under the session's
shared output folder (see ``gridcast.plans.workspace``) and return the
table read back.
"""
