"""basketry: market-basket mining on Spark DataFrames.

Frequent itemsets are found level by level (Apriori): count the k-subsets of
weighted baskets, keep those reaching the support threshold, trim the baskets to
the items that survived, merge equal baskets and go on with k + 1.  Association
rules with one consequent item are derived from the itemsets with an equi-join.
Every step is a DataFrame transformation made of Spark built-ins, so Catalyst
plans it and the work spreads over the cluster.

Subpackages:

* ``functions``  column expressions: basket-line parsing, dates, number text.
* ``operators``  DataFrame -> DataFrame building blocks and the level-wise miner.
* ``sources``    readers and writers: basket text files, saved level files,
                 till receipt lines, text and table sinks.
* ``plans``      ready-made jobs over a folder of Parquet tables.
* ``streaming``  Structured Streaming jobs over till lines and basket files.
"""

__version__ = "0.1.0"
