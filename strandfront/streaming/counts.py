"""Running counts of words and of k-mers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from strandfront.functions.text import upper_bases
from strandfront.operators.counting import text_lines, word_counts
from strandfront.operators.kmers import clean_lines, occurrences, paginate
from strandfront.plans.limits import BLOCK_SPAN
from strandfront.plans.lineage import checkpoint
from strandfront.sinks.ranged_tables import RangePartitionedTable
from strandfront.sinks.tables import StoredTable
from strandfront.streaming.batches import run_batches

_COUNT_SCHEMA = "file_name string, kmer string, freq long"
_LINE_SCHEMA = "file_name string, block long, byte_offset long, outline string"
_BLOCK_SCHEMA = "file_name string, block long, bases string"
# Placeholder for omitted bases. K-mers that span it are not counted.
_GAP_MARKER = "|"


class WordCounts:
    """Maintains a stored table of word counts over a stream's ``text`` column."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = StoredTable(
            spark, f"{folder}/counts", "word string, n long", ["word"]
        )

    def follow(self, documents: DataFrame, every: str | None = None) -> None:
        counts = word_counts(text_lines(documents))
        run_batches(
            counts,
            self.folder,
            lambda updates, batch_id: self.table.merge(batch_id, updates),
            "update",
            every,
        )


class KmerCounts:
    """Maintains a stored table of k-mer counts (``freq``) per file, from lines that may arrive out of order.

    After each batch, the counts reflect all lines seen so far. A line inserted between two others adds its own
    k-mers and replaces those that spanned the old line boundary. This requires only each line's ``outline``: its
    first and last ``k - 1`` bases. One table stores the line outlines, from which a batch recomputes the boundary
    k-mers in the affected blocks; another stores one outline per block for k-mers that span block boundaries.
    A batch reads only the key ranges of its own blocks or files from each table. ``k`` and the block span must not
    change between runs that use the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 3):
        self.folder, self.k = folder, k
        self.table = RangePartitionedTable(
            spark, f"{folder}/counts", _COUNT_SCHEMA, ["file_name", "kmer"]
        )
        self._lines = RangePartitionedTable(
            spark,
            f"{folder}/lines",
            _LINE_SCHEMA,
            ["file_name", "block", "byte_offset"],
        )
        self._blocks = RangePartitionedTable(
            spark, f"{folder}/blocks", _BLOCK_SCHEMA, ["file_name", "block"]
        )

    def follow(self, lines: DataFrame, every: str | None = None) -> None:
        lines_with_block = (
            clean_lines(lines)
            .filter("bases != ''")
            .selectExpr(
                "file_name",
                f"byte_offset div {BLOCK_SPAN(lines.sparkSession)} AS block",
                "byte_offset",
                f"{upper_bases('bases')} AS bases",
            )
        )
        run_batches(lines_with_block, self.folder, self._apply, every=every)

    def _apply(self, lines: DataFrame, batch_id: int) -> None:
        block_key = self._blocks.key
        line_key = [*self._blocks.key, "byte_offset"]
        stored_lines = self._lines.read_near(lines.select(*block_key), before=batch_id)
        new_lines = lines.dropDuplicates(line_key).join(
            stored_lines, line_key, "left_anti"
        )
        new_lines = checkpoint(
            new_lines.withColumn("outline", expr(_mask_interior("bases", self.k)))
        )
        affected_blocks = checkpoint(
            stored_lines.join(
                new_lines.select(*block_key).distinct(), block_key, "left_semi"
            )
            .unionByName(new_lines, allowMissingColumns=True)
            .groupBy(*block_key)
            .agg(
                expr(
                    "sort_array(collect_list(struct(byte_offset, outline, bases))) AS lines"
                )
            )
            .selectExpr(
                *block_key,
                "concat_ws('', filter(lines, line -> line.bases IS NULL).outline) AS old_joints",
                "concat_ws('', lines.outline) AS joints",
                f"concat_ws('{_GAP_MARKER}', lines.bases) AS insides",
            )
        )
        stack_expr = "stack(3, 1, insides, 1, joints, -1, old_joints) AS (sign, text)"
        within_block = affected_blocks.selectExpr(
            "file_name", "0L AS start", stack_expr
        ).withColumn("text", expr("binary(text)"))
        block_updates = affected_blocks.selectExpr(
            *block_key, f"{_mask_interior('joints', self.k)} AS bases"
        )
        affected_files = affected_blocks.select("file_name")
        old_blocks = self._blocks.read_near(affected_files, before=batch_id).join(
            block_updates, "file_name", "left_semi"
        )
        new_blocks = old_blocks.join(
            block_updates, self._blocks.key, "left_anti"
        ).unionByName(block_updates)
        signed_blocks = old_blocks.withColumn("sign", lit(-1)).unionByName(
            new_blocks.withColumn("sign", lit(1))
        )
        cross_block = paginate(
            signed_blocks.withColumnRenamed("block", "byte_offset"),
            ["file_name", "sign"],
            self.k,
        )
        deltas = checkpoint(
            occurrences(within_block.unionByName(cross_block.drop("page")), self.k)
            .filter(f"NOT contains(kmer, '{_GAP_MARKER}')")
            .groupBy(*self.table.key)
            .agg(expr("sum(sign) AS change"))
            .filter("change != 0")
        )
        counts = deltas.join(
            self.table.read_near(deltas, before=batch_id), self.table.key, "left"
        )
        self.table.merge(
            batch_id,
            counts.withColumn("freq", expr("coalesce(freq, 0) + change")),
            deleted="freq = 0",
        )
        self._blocks.merge(batch_id, block_updates)
        self._lines.merge(batch_id, new_lines)


def _mask_interior(bases_expr: str, k: int) -> str:
    """Return SQL that keeps the first and last ``k - 1`` bases around a gap marker, leaving no complete k-mer."""
    return f"IF(length({bases_expr}) < {k}, {bases_expr}, concat(left({bases_expr}, {k - 1}), '{_GAP_MARKER}', right({bases_expr}, {k - 1})))"
