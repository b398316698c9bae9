from bisect import bisect_left
from itertools import accumulate, groupby

from pyspark.sql.functions import col, lit, transform

from gridlake.llm.arrays import count_below, map_runs, running_totals

SORTED_ARRAYS = [
    sorted(n * n % 7 for n in range(size)) for size in (0, 1, 2, 3, 4, 7, 8, 9, 33)
]


def test_array_expressions_match_python_reference(spark):
    items = col("items")
    df = spark.createDataFrame(
        [(a,) for a in SORTED_ARRAYS], "items array<int>"
    ).select(
        items,
        running_totals(items),
        transform(lit(list(range(6))), lambda value: count_below(items, value)),
        map_runs(items, lambda item: item, lambda first, last: last - first + 1),
    )
    for values, totals, counts, run_lengths in df.collect():
        assert totals == list(accumulate(values))
        assert counts == [bisect_left(values, value) for value in range(6)]
        assert run_lengths == [len(list(run)) for _, run in groupby(values)]
