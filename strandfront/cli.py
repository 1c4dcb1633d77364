"""Command-line interface: ``python -m strandfront <command>``.

The exit code is 0 on success, 1 if a validation fails, and 2 if the arguments, input or output directory
are invalid.
"""

import argparse
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from strandfront.functions.dominance import MARGIN_FACTOR
from strandfront.functions.formulas import KNOWN_PROBLEMS, Formulas
from strandfront.jobs import (
    archives,
    counting,
    postings,
    searches,
    sequences,
    sorts,
    studies,
    traffic,
)
from strandfront.jobs.solver_studies import RUNS_PER_BATCH, SolverStudy
from strandfront.kernels.generations import SOLVERS, SolverSettings
from strandfront.kernels.sequence_format import COMPRESSIONS
from strandfront.operators import extremes, indicators, preferences, scoring
from strandfront.operators.counting import text_lines
from strandfront.operators.evolution import PLAN_EFFORT, TOUR_EFFORT, Effort
from strandfront.operators.screening import filter_valid_rows
from strandfront.operators.solvers import RUNS_PER_PAIR, full_plan
from strandfront.plans.lineage import checkpoint
from strandfront.queries.catalog import QUERIES
from strandfront.queries.inputs import read_combined_reference_fronts
from strandfront.sinks.files import COMPRESSION_SUFFIXES
from strandfront.sources.formulas import read_formulas
from strandfront.sources.records import read_sort_folders, read_sort_side
from strandfront.sources.sequence_files import read_numbered_records
from strandfront.sources.studies import (
    parse_vectors,
    read_reference_front,
    read_study_tree,
    read_vector_files,
)
from strandfront.sources.tables import SCHEMAS, read_table, stream_files
from strandfront.sources.text_files import (
    read_lines,
    read_numbered_lines,
    read_sequence_files,
)
from strandfront.storage import exists, publishing
from strandfront.streaming.counts import KmerCounts, WordCounts
from strandfront.streaming.skyline import LiveSkyline
from strandfront.streaming.windows import LiveWindows

Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Callable, tuple[Argument, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strandfront", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("strandfront")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        return args.run(spark, args) or 0
    except sorts.FaultySort as error:
        print(f"strandfront: {error}", file=sys.stderr)
        return 1
    except (
        AnalysisException,
        PythonException,
        FileExistsError,
        FileNotFoundError,
        ValueError,
    ) as error:
        print(f"strandfront: {error}", file=sys.stderr)
        return 2


def _command(*arguments: Argument) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[handler.__name__.replace("_", "-")] = handler, arguments
        return handler

    return register


def _argument(name: str, help_text: str, **options) -> Argument:
    return name, {"help": help_text, **options}


def _flag(name: str, help_text: str) -> Argument:
    return _argument(name, help_text, action="store_true")


def _number(name: str, default: int, help_text: str) -> Argument:
    return _argument(
        name, f"{help_text} (default {default})", type=int, default=default
    )


def _multi_choice_argument(name: str, choices: Iterable[str]) -> Argument:
    return _argument(
        name,
        "which to use (default all)",
        nargs="+",
        choices=list(choices),
        default=list(choices),
    )


def _search_budget_arguments(default: Effort) -> tuple[Argument, ...]:
    population_arg = _number("--population", default.population, "designs per run")
    return (
        population_arg,
        _number("--evaluations", default.evaluations, "budget per run"),
        SEED_ARG,
    )


INPUTS_ARG = _argument("inputs", "text files or folders", nargs="+")
SINGLE_INPUT_ARG = _argument("inputs", "a file or folder", nargs=1, metavar="input")
STUDIES_DIR_ARG = _argument(
    "inputs", "the folder that holds the studies' folders", nargs=1, metavar="studies"
)
PARQUET_FLAG = _flag("--parquet", "the input is a Parquet table of lines")
TABLES_ARG = _argument("tables", "the folder of Parquet tables")
OUTPUT_ARG = _argument("output", "a folder that does not exist yet")
JOB_DIR_ARG = _argument("folder", "the job's folder, kept from run to run")
STRICT_FLAG = _flag("--strict", "fail on bad input instead of quarantining it")
K = _number("-k", 3, "the length of the k-mers")
SEED_ARG = _number("--seed", 0, "the seed of all random draws")
STREAM_ARGS = (
    _argument("arrivals", "the folder in which Parquet files arrive"),
    JOB_DIR_ARG,
    _argument("--files-per-batch", "the most files in one batch", type=int),
    _argument(
        "--every", "keep running, with batches at an interval such as '1 minute'"
    ),
)
OBJECTIVES_ARG = _number("--objectives", 2, "the number of objectives")
FRONT_INDICATORS = {
    "all": indicators.score_fronts,
    **{name.lower(): indicator for name, indicator in indicators.INDICATORS.items()},
    "generalized-spread": indicators.generalized_spread,
    "multiplicative-epsilon": indicators.multiplicative_epsilon,
}


@_command(
    INPUTS_ARG,
    OUTPUT_ARG,
    PARQUET_FLAG,
    K,
    _argument(
        "--form",
        "the form of the index",
        choices=sequences.INDEX_FORMS,
        default="per-file",
    ),
    _flag("--legacy-carry", "count line ends twice, as older indexes do"),
)
def kmer_index(spark, args):
    """Index the positions of every k-mer in sequence files."""
    lines = _input(spark, args, "fasta_lines", read_sequence_files)
    sequences.build_index(lines, args.output, args.k, args.form, args.legacy_carry)


@_command(
    INPUTS_ARG,
    OUTPUT_ARG,
    PARQUET_FLAG,
    K,
    _number("--page-width", 4096, "the offsets that one page spans"),
)
def paged_index(spark, args):
    """Index sequence files as a Parquet table of bounded-size pages."""
    lines = _input(spark, args, "fasta_lines", read_sequence_files)
    sequences.build_paged_index(lines, args.output, args.k, args.page_width)


@_command(
    INPUTS_ARG,
    OUTPUT_ARG,
    PARQUET_FLAG,
    _argument(
        "--compression",
        "compress the output",
        choices=[name for name in COMPRESSION_SUFFIXES if name],
    ),
    _flag("--as-table", "write a Parquet table of the cleaned lines"),
)
def clean_sequences(spark, args):
    """Remove everything except nucleotide bases from sequence files."""
    lines = _input(spark, args, "fasta_lines", read_sequence_files)
    sequences.clean_files(lines, args.output, args.compression, args.as_table)


@_command(INPUTS_ARG, OUTPUT_ARG, PARQUET_FLAG)
def count_words(spark, args):
    """Count lowercased words in the input text."""
    texts = _input(spark, args, "documents", read_lines)
    counting.count_words(text_lines(texts) if args.parquet else texts, args.output)


@_command(SINGLE_INPUT_ARG, OUTPUT_ARG, PARQUET_FLAG, STRICT_FLAG)
def count_triplets(spark, args):
    """Count triplets in sequencing reads per chromosome."""
    counting.count_triplets(
        _input(spark, args, "read_lines", read_lines), args.output, args.strict
    )


@_command(INPUTS_ARG, OUTPUT_ARG, STRICT_FLAG)
def load_index(spark, args):
    """Parse a map-format text index into a typed table."""
    postings.load_index(
        read_numbered_lines(spark, args.inputs), args.output, args.strict
    )


@_command(INPUTS_ARG, OUTPUT_ARG, STRICT_FLAG)
def deduplicate_occurrences(spark, args):
    """Parse occurrence lines into a deduplicated table."""
    postings.deduplicate_occurrences(
        read_numbered_lines(spark, args.inputs), args.output, args.strict
    )


@_command(
    INPUTS_ARG,
    JOB_DIR_ARG,
    STRICT_FLAG,
    _flag("--occurrences", "the input holds occurrence lines, not index lines"),
)
def merge_index(spark, args):
    """Merge index text or new occurrences into a stored index."""
    index = postings.StoredIndex(spark, args.folder)
    merge = (
        index.merge_occurrence_lines if args.occurrences else index.merge_index_lines
    )
    merge(read_lines(spark, args.inputs), args.strict)


@_command(
    INPUTS_ARG,
    OUTPUT_ARG,
    PARQUET_FLAG,
    STRICT_FLAG,
    _flag("--true-mean", "divide by the full number of readings"),
)
def speed_windows(spark, args):
    """Aggregate speed readings into five-minute averages per road segment."""
    traffic.write_windows(
        _input(spark, args, "traffic_lines", read_lines),
        args.output,
        args.strict,
        args.true_mean,
    )


@_command(TABLES_ARG, JOB_DIR_ARG)
def ingest_readings(spark, args):
    """Load traffic lines into typed and quarantine tables, and print the counts per status."""
    store = traffic.ReadingStore(spark, args.folder)
    store.ingest(read_table(spark, args.tables, "traffic_lines"))
    store.report.read().orderBy("status").show()


@_command(
    TABLES_ARG,
    JOB_DIR_ARG,
    _argument(
        "--load-id", "lines count anew under each id, and once within it", default=""
    ),
)
def update_windows(spark, args):
    """Merge new traffic lines into the stored speed windows."""
    traffic.WindowStore(spark, args.folder).load(
        read_table(spark, args.tables, "traffic_lines"), args.load_id
    )


@_command(
    _argument("files", "a folder of SequenceFiles"),
    OUTPUT_ARG,
    _number("--depth", 0, "subfolders above the files"),
)
def load_records(spark, args):
    """Load plain or compressed SequenceFiles into a table with each record's source file and record number."""
    with publishing(spark, args.output) as staging:
        read_numbered_records(spark, args.files, args.depth).write.parquet(staging)


@_command(
    TABLES_ARG,
    OUTPUT_ARG,
    _argument(
        "--compression", "what is compressed", choices=COMPRESSIONS, default="none"
    ),
)
def export_records(spark, args):
    """Export the sort records table as SequenceFiles, with one directory per job and side (input or output)."""
    sorts.export_records(
        read_table(spark, args.tables, "sort_records"),
        args.output,
        f"'{args.compression}'",
    )


@_command(
    _argument("sort_input", "a folder of SequenceFiles"),
    OUTPUT_ARG,
    _number("--files", 1, "the files to write"),
)
def sort_records(spark, args):
    """Sort binary records into partitioned SequenceFiles, and validate the output."""
    sorts.sort_records(
        read_sort_side(spark, args.sort_input, "input"), args.output, args.files
    )


@_command(
    _argument("sort_input", "the folder of SequenceFiles that the sort read"),
    _argument("sort_output", "the folder that it wrote"),
    JOB_DIR_ARG,
    _flag("--deep", "also compare the records one by one"),
)
def validate_sort(spark, args):
    """Check that a sort's output is complete, ordered and correctly partitioned."""
    is_valid = sorts.validate(
        read_sort_folders(spark, args.sort_input, args.sort_output),
        args.folder,
        args.deep,
    )
    print(
        "The sort is sound."
        if is_valid
        else f"The sort is faulty; the findings are in {args.folder}."
    )
    return 0 if is_valid else 1


@_command(
    _argument("indicator", "what to measure", choices=FRONT_INDICATORS),
    _argument("reference", "the file with the reference front"),
    _argument("fronts", "files with one front each, or folders of them", nargs="+"),
    OUTPUT_ARG,
    OBJECTIVES_ARG,
    _flag(
        "--filter-reference", "drop the dominated points of the reference front first"
    ),
)
def measure_fronts(spark, args):
    """Compute one quality indicator, or all five study indicators, for each front file and write them as TSV."""
    with publishing(spark, args.output) as staging:
        reference_front = checkpoint(
            read_reference_front(
                spark, args.reference, args.objectives, args.filter_reference
            )
        )
        vectors = read_vector_files(spark, args.fronts, args.objectives)
        points = vectors.selectExpr(
            "'' AS problem", "file_path", "line_no AS point_id", "vector AS objectives"
        )
        indicator_fn = FRONT_INDICATORS[args.indicator]
        scores = indicator_fn(
            checkpoint(points),
            indicators.ReferenceFronts(reference_front),
            ["problem", "file_path"],
        )
        scores.drop("problem").write.csv(staging, sep="\t", header=True)


@_command(_argument("fronts", "a folder of front files"), OUTPUT_ARG, OBJECTIVES_ARG)
def filter_fronts(spark, args):
    """Copy a directory tree of front files, dropping dominated points."""
    vectors = parse_vectors(read_study_tree(spark, args.fronts), args.objectives)
    studies.filter_fronts(
        vectors.withColumnRenamed("vector", "objectives"), args.output
    )


@_command(
    TABLES_ARG,
    _argument("problem", "the problem whose trials compete"),
    _argument("weights", "a file with one preference vector per line"),
    OUTPUT_ARG,
    OBJECTIVES_ARG,
)
def best_by_preference(spark, args):
    """Select the best trial for each preference vector in a file, and write the result as Parquet."""
    with publishing(spark, args.output) as staging:
        trials = _read_valid_rows(spark, args, "trials", "objectives", "violation")
        trials = trials.filter(
            (col("problem") == args.problem) & (size("objectives") == args.objectives)
        )
        vectors = read_vector_files(spark, [args.weights], args.objectives)
        weights = vectors.select(lit(args.problem), "line_no", "vector").toDF(
            "problem", "weight_no", "weights"
        )
        preferences.best_by_preference(
            trials, checkpoint(weights), "trial_id"
        ).write.parquet(staging)


@_command(
    TABLES_ARG,
    OUTPUT_ARG,
    _argument(
        "--factor",
        f"the margin (default {MARGIN_FACTOR})",
        type=float,
        default=MARGIN_FACTOR,
    ),
    _argument(
        "--on",
        "the objectives to compare on, from 0 (default all)",
        type=int,
        nargs="+",
    ),
)
def shortlist(spark, args):
    """List the trials within a relative margin of an objective's best value."""
    with publishing(spark, args.output) as staging:
        trials = _read_valid_rows(spark, args, "trials", "objectives", "violation")
        extremes.filter_near_best(
            trials, ["problem"], "trial_id", args.factor, args.on
        ).write.parquet(staging)


@_command(
    TABLES_ARG,
    JOB_DIR_ARG,
    _multi_choice_argument("--indicators", indicators.INDICATORS),
)
def score_runs(spark, args):
    """Add each run's final front and quality indicators to a study directory."""
    study = studies.StudyFolder(spark, args.folder)
    study.add_runs(
        _read_valid_rows(spark, args, "front_points", "objectives"),
        _load_reference_fronts(spark, args),
        args.indicators,
    )
    study.unusable_references.read().show(truncate=False)


@_command(
    TABLES_ARG,
    JOB_DIR_ARG,
    _argument(
        "--problems", "run these problems instead of the table study_plan", nargs="+"
    ),
    _multi_choice_argument("--solvers", SOLVERS),
    _number(
        "--runs",
        RUNS_PER_PAIR,
        "runs of each of the --solvers on each of the --problems",
    ),
    SEED_ARG,
    _number(
        "--runs-per-batch", RUNS_PER_BATCH, "runs that are made and saved together"
    ),
    *(
        _argument(
            f"--{field.name.replace('_', '-')}",
            f"default {field.default}",
            type=field.type,
            default=field.default,
        )
        for field in fields(SolverSettings)
    ),
)
def run_study(spark, args):
    """Execute the planned runs missing from a study directory, and write their fronts, variables and indicators."""
    settings = SolverSettings(
        **{field.name: getattr(args, field.name) for field in fields(SolverSettings)}
    )
    if args.problems:
        plan = full_plan(spark, args.solvers, args.problems, args.runs, args.seed)
    else:
        plan = read_table(spark, args.tables, "study_plan")
    has_extra_points = exists(spark, f"{args.tables}/extra_reference_points.parquet")
    reference = (
        read_combined_reference_fronts(spark, args.tables)
        if has_extra_points
        else _load_reference_fronts(spark, args)
    )
    study = SolverStudy(spark, args.folder)
    problems = read_table(spark, args.tables, "problems")
    study.run(
        plan,
        problems,
        _load_formulas(spark, args),
        reference,
        settings,
        args.runs_per_batch,
    )
    study.refused.read().groupBy("algorithm", "problem", "reasons").count().show(
        truncate=False
    )
    study.unusable_problems().show(truncate=False)


@_command(STUDIES_DIR_ARG, OUTPUT_ARG, PARQUET_FLAG)
def study_statistics(spark, args):
    """Compute summary statistics from study indicator files."""
    studies.summarise_samples(_read_study_lines(spark, args), args.output)


@_command(STUDIES_DIR_ARG, OUTPUT_ARG, PARQUET_FLAG)
def comparison_tables(spark, args):
    """Write tables of means and medians per algorithm and problem."""
    studies.tabulate_comparisons(_read_study_lines(spark, args), args.output)


@_command(STUDIES_DIR_ARG, OUTPUT_ARG, PARQUET_FLAG)
def rank_sum_tables(spark, args):
    """Write rank-sum test tables showing which algorithms differ significantly."""
    studies.tabulate_tests(_read_study_lines(spark, args), args.output)


@_command(STUDIES_DIR_ARG, TABLES_ARG, OUTPUT_ARG, PARQUET_FLAG)
def load_fronts(spark, args):
    """Parse study FUN and VAR files into a typed table."""
    studies.load_fronts(
        _read_study_lines(spark, args),
        read_table(spark, args.tables, "problems"),
        args.output,
    )


@_command(TABLES_ARG, JOB_DIR_ARG)
def export_populations(spark, args):
    """Export each population as a FUN and a VAR file in the next export_N subdirectory."""
    studies.export_populations(
        _read_valid_rows(spark, args, "solutions", "objectives", "variables"),
        args.folder,
    )


@_command(TABLES_ARG, OUTPUT_ARG)
def update_reference(spark, args):
    """Write new reference fronts that incorporate all reported fronts."""
    points = _read_valid_rows(spark, args, "front_points", "objectives")
    studies.update_reference(
        points, _load_reference_fronts(spark, args).points, args.output
    )


@_command(TABLES_ARG, JOB_DIR_ARG)
def merge_archive(spark, args):
    """Merge new trials into the stored archive of non-dominated designs."""
    archives.DailyArchive(spark, args.folder).merge(
        _read_valid_rows(spark, args, "trials", "objectives", "violation")
    )


@_command(
    TABLES_ARG,
    OUTPUT_ARG,
    _flag("--best", "keep only the undominated designs of each problem"),
)
def score_designs(spark, args):
    """Score real-valued and binary-encoded candidates with their problem's formulas, and write them as Parquet."""
    with publishing(spark, args.output) as staging:
        designs = scoring.real_designs(
            *_read_candidates_and_problems(spark, args)
        ).select("candidate_id", "problem", "variables")
        if args.best:
            scoring.non_dominated_designs(
                designs, _load_formulas(spark, args), ["problem"], "candidate_id"
            ).write.parquet(staging)
        else:
            scoring.with_scores(designs, _load_formulas(spark, args)).write.parquet(
                staging
            )


@_command(
    TABLES_ARG,
    _argument("problem", "the problem to search"),
    OUTPUT_ARG,
    _number("--runs", 100, "independent searches"),
    _number("--draws", 25_000, "designs per search"),
    SEED_ARG,
)
def random_search(spark, args):
    """Run random search on a problem, and write each run's front."""
    problems = read_table(spark, args.tables, "problems")
    formulas = _load_formulas(spark, args)
    searches.run_random_search(
        problems, args.problem, args.output, args.runs, args.draws, args.seed, formulas
    )


@_command(TABLES_ARG, JOB_DIR_ARG, *_search_budget_arguments(Effort()))
def evolve(spark, args):
    """Run an independent evolutionary search for each batch of candidates."""
    searches.evolve_batches(
        *_read_candidates_and_problems(spark, args),
        args.folder,
        _build_search_budget(args),
        _load_formulas(spark, args),
    )


@_command(TABLES_ARG, JOB_DIR_ARG, *_search_budget_arguments(PLAN_EFFORT))
def search_plans(spark, args):
    """Run an independent evolutionary search for each batch of radio network plans."""
    searches.search_plans(
        *_read_candidates_and_problems(spark, args),
        args.folder,
        _build_search_budget(args),
    )


@_command(TABLES_ARG, JOB_DIR_ARG, *_search_budget_arguments(TOUR_EFFORT))
def search_tours(spark, args):
    """Run an independent evolutionary search for each batch of tours."""
    searches.search_tours(
        *_read_candidates_and_problems(spark, args),
        args.folder,
        _build_search_budget(args),
    )


@_command(*STREAM_ARGS)
def stream_words(spark, args):
    """Incrementally update word counts from a stream of documents."""
    WordCounts(spark, args.folder).follow(
        _read_input_stream(spark, args, "documents"), args.every
    )


@_command(*STREAM_ARGS, K)
def stream_kmers(spark, args):
    """Incrementally update k-mer counts from a stream of sequence file lines."""
    KmerCounts(spark, args.folder, args.k).follow(
        _read_input_stream(spark, args, "fasta_lines"), args.every
    )


@_command(
    *STREAM_ARGS,
    _flag("--finish", "no more input will come: emit the remaining windows"),
)
def stream_windows(spark, args):
    """Append speed windows from a stream of traffic lines."""
    job = LiveWindows(spark, args.folder)
    lines = _read_input_stream(spark, args, "traffic_lines")
    if args.finish:
        job.finish(lines)
    else:
        job.follow(lines, args.every)


@_command(TABLES_ARG, *STREAM_ARGS)
def stream_skyline(spark, args):
    """Incrementally update the non-dominated set from a stream of trials."""
    problems = read_table(spark, args.tables, "problems")
    LiveSkyline(spark, args.folder).follow(
        _read_input_stream(spark, args, "trials"), problems, args.every
    )


@_command(
    _argument("name", f"one of: {', '.join(QUERIES)}", choices=QUERIES, metavar="name"),
    TABLES_ARG,
    OUTPUT_ARG,
)
def query(spark, args):
    """Run a predefined query, and write its result as Parquet."""
    with publishing(spark, args.output) as staging:
        QUERIES[args.name](spark, args.tables).write.parquet(staging)


def _input(spark: SparkSession, args, table: str, read_text: Callable) -> DataFrame:
    return (
        spark.read.schema(SCHEMAS[table]).parquet(*args.inputs)
        if args.parquet
        else read_text(spark, args.inputs)
    )


def _read_study_lines(spark: SparkSession, args) -> DataFrame:
    return _input(
        spark, args, "study_lines", lambda spark, roots: read_study_tree(spark, *roots)
    )


def _read_valid_rows(spark: SparkSession, args, table: str, *columns: str) -> DataFrame:
    return filter_valid_rows(
        read_table(spark, args.tables, table),
        read_table(spark, args.tables, "problems"),
        *columns,
    )


def _read_candidates_and_problems(
    spark: SparkSession, args
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, args.tables, "candidates"), read_table(
        spark, args.tables, "problems"
    )


def _build_search_budget(args) -> Effort:
    return Effort(args.population, args.evaluations, args.seed)


def _load_formulas(spark: SparkSession, args) -> dict[str, Formulas]:
    """Return the built-in formulas, extended and overridden by the ``problem_formulas`` table if it exists."""
    if not exists(spark, f"{args.tables}/problem_formulas.parquet"):
        return KNOWN_PROBLEMS
    tables = (
        read_table(spark, args.tables, name)
        for name in ("problem_formulas", "problems")
    )
    return KNOWN_PROBLEMS | read_formulas(*tables)


def _load_reference_fronts(spark: SparkSession, args) -> indicators.ReferenceFronts:
    return indicators.ReferenceFronts(
        _read_valid_rows(spark, args, "reference_points", "objectives")
    )


def _read_input_stream(spark: SparkSession, args, table: str) -> DataFrame:
    return stream_files(spark, args.arrivals, table, args.files_per_batch)
