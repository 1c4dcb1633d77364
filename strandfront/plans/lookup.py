"""Compare a large table against a lookup table, such as reference fronts or preference vectors."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from strandfront.plans.arrays import OutputSchema, split_by_keys, to_numpy
from strandfront.plans.groups import Groups
from strandfront.plans.sizes import TableSize
from strandfront.plans.tasks import Kernel, reduce_cogroups, reduce_groups


class LookupTable:
    """A lookup table that is matched to input rows by the join keys ``on``.

    The table is broadcast if its measured size is small enough. Otherwise it is salted into buckets and
    joined, ``whole`` is false, and kernels produce one partial result per bucket. Kernels receive their own
    inputs followed by the lookup table's non-key columns. Input rows without a match are dropped.
    """

    def __init__(self, lookup_df: DataFrame, on: Sequence[str]):
        self.on = list(on)
        self.columns = lookup_df.drop(*on).columns
        self.whole = TableSize.of(lookup_df).fits_broadcast(lookup_df.sparkSession)
        if self.whole:
            arrays_by_key = {
                key: to_numpy(group, self.columns)
                for key, group in split_by_keys(lookup_df.toArrow(), on)
            }
            self._shared = lookup_df.sparkSession.sparkContext.broadcast(arrays_by_key)
        else:
            salted_df = Groups.of(lookup_df, on).salted(
                lookup_df, ", ".join(self.columns)
            )
            self._parts = salted_df.drop("_parts").withColumnRenamed(
                "_part", "_side_part"
            )

    def meet_groups(
        self,
        df: DataFrame,
        keys: Sequence[str],
        kernel: Kernel,
        inputs: Sequence[str],
        result_ddl: str,
        also_alone: bool = False,
    ) -> DataFrame:
        """Reduce each group of ``df`` together with its matching lookup rows. Group sizes must be bounded.

        With ``also_alone``, unmatched groups are reduced too, using only their own inputs. This requires the
        lookup table to be broadcast.
        """
        on = self.on
        if not self.whole:
            left = df.join(self._parts.select(*on, "_side_part").distinct(), on)
            right = df.select(*keys).distinct().join(self._parts, on)
            bucket_keys = [*keys, "_side_part"]
            return reduce_cogroups(
                left, right, bucket_keys, kernel, (inputs, self.columns), result_ddl
            ).drop("_side_part")

        broadcast_lookup = self._shared

        def apply_with_lookup(*arrays):
            lookup_arrays = broadcast_lookup.value.get(
                tuple(values[0] for values in arrays[: len(on)]), ()
            )
            return (
                kernel(*arrays[len(on) :], *lookup_arrays)
                if lookup_arrays or also_alone
                else None
            )

        return reduce_groups(df, keys, apply_with_lookup, [*on, *inputs], result_ddl)

    def meet(
        self, df: DataFrame, kernel: Kernel, inputs: Sequence[str], result_ddl: str
    ) -> DataFrame:
        """Like ``meet_groups``, but on arbitrary batches of rows. Needs no shuffle if the lookup is broadcast."""
        on = self.on
        df = df.select(*on, *inputs)
        if not self.whole:
            salted_df = Groups.of(df, on).salted(df, ", ".join(inputs))
            return self.meet_groups(
                salted_df, [*on, "_part"], kernel, inputs, result_ddl
            ).drop("_part")

        broadcast_lookup = self._shared
        output = OutputSchema(df, on, result_ddl)

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, group in split_by_keys(pa.Table.from_batches([batch]), on):
                    if key in broadcast_lookup.value:
                        result = kernel(
                            *to_numpy(group, inputs), *broadcast_lookup.value[key]
                        )
                        yield from output.table(group, [result], [0]).to_batches()

        return df.mapInArrow(map_batches, output.schema)
