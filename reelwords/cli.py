"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import importlib
import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pkgutil import iter_modules
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelwords import plans
from reelwords.codes import REPLACEMENT_LETTERS, STUDY_GENRES, STUDY_OCCUPATIONS
from reelwords.functions.distance import Distance
from reelwords.jobs import deliveries, rating_files, texts, word_clusters
from reelwords.jobs.rating_files import RatingFiles
from reelwords.jobs.ratings_report import write_report
from reelwords.jobs.screening import validate_files
from reelwords.jobs.word_clusters import DEFAULT_SWEEP_CONFIGS, Setting
from reelwords.models.word_kmeans import WordKMeans, materialize_vocabulary
from reelwords.operators.audit import find_invalid_lines
from reelwords.operators.centroids import Centroid
from reelwords.operators.clusters import collect_centers
from reelwords.operators.facts import DEMOGRAPHICS, RatingTables
from reelwords.operators.pages import (
    ARTICLE_CONTAINER,
    ARTICLE_SKIP,
    explode_html_words,
)
from reelwords.session import build_session
from reelwords.sources.datasets import save_dataset, save_text
from reelwords.sources.html_files import read_html_pages
from reelwords.sources.tables import read_table
from reelwords.streaming import articles, ingest, tastes, viewing, word_labels
from reelwords.streaming.running import TEXT, read_file_stream

Handler = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]
Option = tuple[str, dict[str, Any]]

_COMMAND_OPTIONS: dict[Handler, tuple[Option, ...]] = {}


def command(*options: Option) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand, using its name as the command name and its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        _COMMAND_OPTIONS[handler] = options
        return handler

    return register


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Build the arguments for one ``add_argument`` call."""
    return flag, {"help": help_text, **kwargs}


def required_option(flag: str, help_text: str) -> Option:
    """Build a required option."""
    return option(flag, help_text, required=True)


OUTPUT_OPTION = required_option("--output", "folder for the results")
RAW_FILE_OPTIONS = (
    required_option("--ratings", "text file or folder of rating lines"),
    required_option("--movies", "text file or folder of movie lines"),
    required_option("--users", "text file or folder of user lines"),
    option("--strict", "fail if any line is bad", action="store_true"),
    option(
        "--encoding",
        "of the three files",
        choices=("UTF-8", "ISO-8859-1"),
        default="UTF-8",
    ),
)
DIMENSION_TABLE_OPTIONS = (
    required_option("--movies", "Parquet table of movies"),
    required_option("--users", "Parquet table of users"),
)
DELIVERY_OPTIONS = (
    required_option("--ratings", "Parquet table with the delivered ratings"),
    required_option(
        "--delivery-id",
        "name of the delivery; one that the table already has is skipped",
    ),
    required_option("--table", "folder of the stored table"),
)
HTML_FILES_OPTION = option(
    "--html-files", "the pages are a folder of HTML files instead", action="store_true"
)
PAGE_OPTIONS = (
    required_option("--pages", "Parquet table of page_id and html"),
    HTML_FILES_OPTION,
)
STREAM_OPTIONS = (
    required_option("--inbox", "folder in which files arrive"),
    required_option("--output", "folder for the results and the checkpoint"),
    option(
        "--interval",
        'keep running at this interval, such as "5 minutes", instead of catching up once',
    ),
    option("--batch-bytes", "cut a backlog into batches of about this size", type=int),
)
CLUSTERING_OPTIONS = (
    option(
        "--distance",
        "between words",
        choices=[method.value for method in Distance],
        default="mean",
    ),
    option(
        "--centroid",
        "of a cluster",
        choices=[method.value for method in Centroid],
        default="mode",
    ),
    option("--drop-empty", "let clusters without words vanish", action="store_true"),
)
WORDS_OPTION = required_option("--words", "Parquet table with a word per row")
CENTERS_OPTION = required_option("--centers", "Parquet table of cluster_id and center")
SEED_OPTION = option("--seed", "of the random draws", type=int, default=1)
MAX_ITERATIONS_OPTION = option(
    "--max-iterations", "stop after so many in any case", type=int, default=40
)


def _rating_files_from_args(args: Namespace) -> RatingFiles:
    return RatingFiles(
        args.ratings, args.movies, args.users, args.strict, args.encoding
    )


def _load_rating_tables(
    spark: SparkSession, ratings: DataFrame, args: Namespace
) -> RatingTables:
    return RatingTables(
        ratings,
        read_table(spark, args.movies, "movies"),
        read_table(spark, args.users, "viewers"),
    )


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return read_file_stream(spark, args.inbox, table_name, args.batch_bytes)


def _read_ratings_stream(spark: SparkSession, args: Namespace) -> RatingTables:
    return _load_rating_tables(spark, _read_input_stream(spark, args, "ratings"), args)


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_html_pages(spark, args.pages)
        if args.html_files
        else read_table(spark, args.pages, "pages")
    )


def _load_centers(spark: SparkSession, args: Namespace) -> dict[int, str]:
    return collect_centers(read_table(spark, args.centers, "start_centers"))


def _setting(text: str) -> Setting:
    k, epsilon, *max_iterations = text.split(",")
    return Setting(int(k), float(epsilon), *map(int, max_iterations))


@command(*RAW_FILE_OPTIONS, OUTPUT_OPTION)
def prepare_profiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a nested profile for each user."""
    return rating_files.prepare_profiles(
        spark, _rating_files_from_args(args), args.output
    )


@command(*RAW_FILE_OPTIONS, OUTPUT_OPTION)
def employed_adult_views(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the movies viewed by employed adults."""
    return rating_files.count_employed_adult_views(
        spark, _rating_files_from_args(args), args.output
    )


@command(
    *RAW_FILE_OPTIONS,
    OUTPUT_OPTION,
    option("--by", "what groups the users", choices=DEMOGRAPHICS, default="age"),
    option("--k", "titles per list", type=int, default=10),
)
def top_movies(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the top-rated titles for each demographic group."""
    return rating_files.list_top_movies(
        spark, _rating_files_from_args(args), args.output, args.by, args.k
    )


@command(
    *RAW_FILE_OPTIONS,
    OUTPUT_OPTION,
    option(
        "--occupations",
        "occupation codes",
        type=int,
        nargs="+",
        default=STUDY_OCCUPATIONS,
    ),
    option("--genres", "genre names", nargs="+", default=STUDY_GENRES),
)
def correlation_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Correlate occupations with favourite genres."""
    return rating_files.study_correlations(
        spark, _rating_files_from_args(args), args.output, args.occupations, args.genres
    )


@command(*RAW_FILE_OPTIONS, OUTPUT_OPTION)
def ratings_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the full ratings report, or resume an interrupted run."""
    return write_report(spark, _rating_files_from_args(args), args.output)


@command(
    *RAW_FILE_OPTIONS,
    OUTPUT_OPTION,
    option(
        "--line-tables",
        "the inputs are Parquet tables of line_id and line; only report",
        action="store_true",
    ),
)
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report raw lines that would be rejected, dropped or duplicated, and output the valid ones."""
    if not args.line_tables:
        return validate_files(spark, _rating_files_from_args(args), args.output)
    invalid_df = find_invalid_lines(
        read_table(spark, args.ratings, "rating_lines"),
        read_table(spark, args.movies, "movie_lines"),
        read_table(spark, args.users, "user_lines"),
    )
    return save_dataset(invalid_df, args.output)


@command(*DELIVERY_OPTIONS)
def merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of ratings into the table of latest ratings per user and movie."""
    table = deliveries.get_latest_ratings_table(spark, args.table)
    deliveries.upsert_latest_ratings(
        table, read_table(spark, args.ratings, "ratings"), args.delivery_id
    )


@command(*DELIVERY_OPTIONS, *DIMENSION_TABLE_OPTIONS)
def refresh_profiles(spark: SparkSession, args: Namespace) -> None:
    """Update the user profile table with a batch of ratings."""
    batch_tables = _load_rating_tables(
        spark, read_table(spark, args.ratings, "ratings"), args
    )
    deliveries.refresh_profiles(
        deliveries.get_profile_table(spark, args.table), batch_tables, args.delivery_id
    )


@command(
    required_option("--input", "text file or folder of ;-separated words"),
    OUTPUT_OPTION,
    option(
        "--letters", "each of them gives one changed copy", default=REPLACEMENT_LETTERS
    ),
    SEED_OPTION,
)
def replace_letters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace a random letter in every word."""
    return texts.mutate_word_file(
        spark, args.input, args.output, args.letters, args.seed
    )


@command(
    *PAGE_OPTIONS,
    OUTPUT_OPTION,
    option("--container", "tag name or #id of the content", default=ARTICLE_CONTAINER),
    option("--skip", "leading paragraphs to leave out", type=int, default=ARTICLE_SKIP),
)
def small_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the stop word ratio of each paragraph."""
    return texts.compute_stop_word_ratios(
        _read_pages(spark, args), args.output, args.container, args.skip
    )


@command(
    *PAGE_OPTIONS,
    OUTPUT_OPTION,
    option("--k", "number of clusters", type=int, default=50),
    option(
        "--epsilon",
        "stop once the centres' mean move is at most this",
        type=float,
        default=3,
    ),
    MAX_ITERATIONS_OPTION,
    SEED_OPTION,
)
def cluster_page_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the words in HTML pages by spelling."""
    config = Setting(args.k, args.epsilon, args.max_iterations)
    return word_clusters.cluster_page_words(
        _read_pages(spark, args), args.output, config, args.seed
    )


@command(
    option("--words", "Parquet table with a word per row"),
    option(
        "--pages", "Parquet table of page_id and html, whose words are taken instead"
    ),
    HTML_FILES_OPTION,
    OUTPUT_OPTION,
    option(
        "--settings",
        "each as K,EPSILON or K,EPSILON,ITERATIONS",
        type=_setting,
        nargs="+",
        default=DEFAULT_SWEEP_CONFIGS,
    ),
    *CLUSTERING_OPTIONS,
    option(
        "--draw-occurrences",
        "draw start words by frequency, so that they may repeat",
        action="store_true",
    ),
    SEED_OPTION,
)
def sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a k-means parameter sweep over a word list or HTML pages, skipping completed configurations."""
    if bool(args.words) == bool(args.pages):
        raise SystemExit("sweep needs either --words or --pages")
    words = (
        read_table(spark, args.words, "word_list")
        if args.words
        else explode_html_words(_read_pages(spark, args))
    )
    kmeans = WordKMeans(
        distance=args.distance, centroid=args.centroid, keep_empty=not args.drop_empty
    )
    return word_clusters.run_parameter_sweep(
        words, args.output, args.settings, args.seed, kmeans, not args.draw_occurrences
    )


@command(
    WORDS_OPTION,
    CENTERS_OPTION,
    required_option("--state", "folder for the finished iterations"),
    option("--members", "folder for the members of the last iteration"),
    option(
        "--epsilon",
        "stop once the centres' mean move is at most this",
        type=float,
        default=0,
    ),
    MAX_ITERATIONS_OPTION,
    option("--stop-after", "run at most this many iterations now", type=int),
    *CLUSTERING_OPTIONS,
)
def cluster_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume k-means on a word list."""
    words = materialize_vocabulary(read_table(spark, args.words, "word_list"))
    kmeans = WordKMeans(
        args.epsilon,
        args.max_iterations,
        args.distance,
        args.centroid,
        not args.drop_empty,
    )
    progress = word_clusters.cluster_with_checkpoints(
        words, _load_centers(spark, args), args.state, kmeans, args.stop_after
    )
    if args.members:
        save_text(
            kmeans.members(words, word_clusters.load_latest_centers(spark, args.state)),
            args.members,
        )
    return progress


@command(*STREAM_OPTIONS)
def stream_ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append incoming rating lines to a typed table."""
    return ingest.start_ingest(
        _read_input_stream(spark, args, TEXT), args.output, args.interval
    )


@command(*STREAM_OPTIONS, *DIMENSION_TABLE_OPTIONS)
def stream_views(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update daily view counts for employed adults."""
    return viewing.start_daily_views(
        _read_ratings_stream(spark, args), args.output, args.interval
    )


@command(*STREAM_OPTIONS, *DIMENSION_TABLE_OPTIONS)
def stream_top_movies(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the monthly top 10 movie rankings."""
    return viewing.start_monthly_ranking(
        _read_ratings_stream(spark, args), args.output, args.interval
    )


@command(*STREAM_OPTIONS, *DIMENSION_TABLE_OPTIONS)
def stream_favourites(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update users' favourite genres."""
    return tastes.start_favourites(
        _read_ratings_stream(spark, args), args.output, args.interval
    )


@command(*STREAM_OPTIONS, *DIMENSION_TABLE_OPTIONS)
def stream_correlations(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the correlations between occupations and favourite genres."""
    return tastes.start_correlation_study(
        _read_ratings_stream(spark, args), args.output, args.interval
    )


@command(*STREAM_OPTIONS)
def stream_articles(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the stop word ratio of each article."""
    return articles.start_article_shares(
        _read_input_stream(spark, args, "article_pages"), args.output, args.interval
    )


@command(*STREAM_OPTIONS, CENTERS_OPTION)
def stream_labels(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Assign incoming words to fixed cluster centers."""
    words = _read_input_stream(spark, args, "word_list")
    return word_labels.start_labelling(
        words, _load_centers(spark, args), args.output, args.interval
    )


@command(*STREAM_OPTIONS, CENTERS_OPTION)
def stream_kmeans(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Assign incoming words to clusters and update the centers with streaming k-means."""
    words = _read_input_stream(spark, args, "word_list")
    return word_labels.start_learning(
        words, _load_centers(spark, args), args.output, args.interval
    )


def discover_queries(
    module: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return a module's public functions with the signature ``(spark, data_dir) -> DataFrame``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__annotations__
        == {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    }


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries in ``reelwords.plans``, keyed by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in discover_queries(module).items()
    }


@command(
    option(
        "name",
        "one of the queries below",
        choices=get_builtin_queries(),
        metavar="name",
    ),
    required_option("--data", "folder of Parquet tables"),
    option("--output", "folder to save the result in"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query."""
    result = get_builtin_queries()[args.name](spark, args.data)
    return save_dataset(result, args.output) if args.output else result


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. Parsed arguments expose the selected ``Handler`` as ``run``."""
    parser = ArgumentParser(
        prog="reelwords",
        description="Movie-rating and article-text analytics on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    query_help = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in get_builtin_queries().items()
    )
    for handler, options in _COMMAND_OPTIONS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=query_help if handler is query else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then show the first rows of a batch result or wait for a streaming query to terminate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelwords").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show()
