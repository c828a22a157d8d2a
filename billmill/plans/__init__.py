"""Predefined queries over a data directory that holds the input tables as ``NAME.parquet``.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that publish
tables also take ``output``; without it they write to a new directory under ``spark.checkpoint.dir``.
No query modifies its inputs. Each query module has a ``*_sql`` counterpart with equivalent
DuckDB SQL, and the tests compare their results.

All queries share these rules:

* An *order number* is ``pedido_faturamento`` parsed as an integer of up to 18 digits, so ``00123``,
  ``123`` and ``123.0`` identify the same order. Anything else is invalid.
* An *extract* is an inbox file that ends in ``.xlsx`` and is not a lock file (``~$...``).
* A *new order* is one that is not in the ledger. Its lines come from the earliest extract containing it.
* A *filed report* is an order's workbook in ``reports/{client}/{month}`` on the file share.
* *Amounts* such as ``1.234,56`` are parsed as exact decimals. Unparseable values become null, and an
  empty sum is zero.
* Strings are compared exactly and lines are not deduplicated, unless a query states otherwise.
"""
