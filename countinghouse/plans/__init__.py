"""End-to-end report jobs, one per business, that read raw inputs and write result tables.

Each job validates all inputs before writing, never modifies them, and is safe to rerun, including
after an interruption. It returns ``result`` and ``row_count`` for each result, counted from the
stored table. Without ``output_dir`` it writes to a new directory under ``spark.checkpoint.dir``.
"""
