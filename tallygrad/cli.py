"""The command line: one subcommand per job. Run `python -m tallygrad --help` for the list."""

import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallygrad.errors import TallygradError
from tallygrad.functions.text import TOPIC_PATTERN
from tallygrad.jobs import bayes, factorization, ingest, logistic
from tallygrad.operators.factorization.averaged import GROUP_SIZE, AveragingSettings
from tallygrad.operators.factorization.recommend import recommend_movies
from tallygrad.operators.factorization.settings import DescentSettings
from tallygrad.operators.labels import LANGUAGES, LabelSet
from tallygrad.operators.logistic.settings import RegressionSettings
from tallygrad.plans.scratch import temporary_scratch
from tallygrad.queries.catalog import discover_queries
from tallygrad.queries.inputs import keeping_tables
from tallygrad.session import build_session
from tallygrad.sources.filesystem import publish_table
from tallygrad.sources.lines import stream_lines
from tallygrad.sources.snapshots import SnapshotStore, read_model
from tallygrad.streaming.base import StreamJob
from tallygrad.streaming.bayes import CountTrainer
from tallygrad.streaming.factorization import RatingLoader
from tallygrad.streaming.logistic import OnlineRegression


def load_documents(spark: SparkSession, args: Namespace) -> None:
    """Load labels<TAB>body files into a document table."""
    ingest.load_documents(spark, args.input, args.output, args.strict)


def load_ratings(spark: SparkSession, args: Namespace) -> None:
    """Load user,movie,rating files into a rating table."""
    ingest.load_ratings(spark, args.input, args.output, args.strict)


def bayes_train(spark: SparkSession, args: Namespace) -> None:
    """Train Naive Bayes counts from labelled text files to sorted count files."""
    bayes.train(
        spark, args.input, args.output, args.files, args.strict, args.topic_pattern
    )


def bayes_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the count files of separate runs into one model table."""
    bayes.merge(spark, args.runs, args.output, args.strict)


def bayes_update(spark: SparkSession, args: Namespace) -> None:
    """Add new deliveries of stories to a stored count model."""
    bayes.update(
        spark, args.runs, args.stories, args.model, args.strict, args.topic_pattern
    )


def bayes_classify(spark: SparkSession, args: Namespace) -> None:
    """Give each story of some text files its most probable topic."""
    bayes.classify_files(
        spark, args.counts, args.input, args.output, args.strict, args.skip_empty_topics
    )


def logistic_train(spark: SparkSession, args: Namespace) -> None:
    """Train one regression per label on text files, and score test files."""
    settings = RegressionSettings(
        args.buckets,
        args.rate,
        args.regularization,
        args.passes,
        args.seed,
        args.shard_size,
    )
    common = (
        spark,
        args.training,
        args.test,
        args.output,
        settings,
        args.labels,
        args.strict,
    )
    if args.legacy:
        pass_sizes = spark.read.parquet(args.pass_sizes) if args.pass_sizes else None
        logistic.train_and_score_legacy(
            *common, pass_size=args.pass_size, pass_sizes=pass_sizes
        )
    else:
        logistic.train_and_score(*common)


def logistic_score(spark: SparkSession, args: Namespace) -> None:
    """Score text files with a stored regression model."""
    model = logistic.load_model(spark, args.model, args.labels, args.buckets)
    logistic.score(spark, model, args.test, args.output, args.strict)


def factorize(spark: SparkSession, args: Namespace) -> None:
    """Factorize rating CSV files into the dense matrices W and H."""
    settings = DescentSettings(args.step_exponent, args.regularization)
    factorization.factorize(
        spark,
        args.input,
        args.w,
        args.h,
        rank=args.rank,
        n_blocks=args.blocks,
        iterations=args.iterations,
        settings=settings,
        seed=args.seed,
        strict=args.strict,
        work_folder=args.work,
        save_every=args.save_every,
    )


def factorize_more(spark: SparkSession, args: Namespace) -> None:
    """Train a stored factor model further on a Parquet table of ratings."""
    ratings = spark.read.parquet(args.ratings)
    settings = DescentSettings(args.step_exponent, args.regularization)
    factorization.continue_training(
        ratings,
        args.model,
        args.output,
        args.blocks,
        args.iterations,
        settings,
        args.save_every,
        args.deal_seed,
    )


def factorize_fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a stored factor model to a Parquet table of ratings by averaged descent, which suits the largest data."""
    settings = AveragingSettings(rank=args.rank, seed=args.seed)
    factorization.fit(
        spark.read.parquet(args.ratings),
        args.model,
        settings,
        args.iterations,
        args.group_size,
    )


def factorize_export(spark: SparkSession, args: Namespace) -> None:
    """Write a stored factor model as dense W and H files."""
    factorization.export_matrices(
        read_model(spark, args.model, "factors"), args.w, args.h
    )


def factorize_import(spark: SparkSession, args: Namespace) -> None:
    """Turn dense W and H files into a stored factor model."""
    factorization.import_matrices(spark, args.w, args.h, args.model)


def recommend(spark: SparkSession, args: Namespace) -> None:
    """Write each user's best unrated movies under a stored factor model as a table."""
    ratings = spark.read.parquet(args.ratings)
    factors = read_model(spark, args.model, "factors")
    publish_table(
        recommend_movies(ratings, factors, args.top, exact=not args.approximate),
        args.output,
    )


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(stream_lines(job.spark, args.inbox), **trigger).awaitTermination()


def stream_bayes(spark: SparkSession, args: Namespace) -> None:
    """Keep Naive Bayes counts current as story files arrive."""
    _run_streaming_job(CountTrainer(spark, args.folder), args)


def stream_logistic(spark: SparkSession, args: Namespace) -> None:
    """Train the regressions online, one step per arriving delivery."""
    settings = RegressionSettings(args.buckets, args.rate, args.regularization)
    _run_streaming_job(
        OnlineRegression(spark, args.folder, args.labels, settings), args
    )


def stream_ratings(spark: SparkSession, args: Namespace) -> None:
    """Load rating CSV files as they arrive, and keep the entry counts current."""
    _run_streaming_job(RatingLoader(spark, args.folder), args)


def old_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a stored model's versions that no job needs any more, for a cleanup to remove."""
    for folder in SnapshotStore(spark, args.model, args.keep).superseded():
        print(folder)


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made analysis of a folder of Parquet tables, and show or store its result."""
    with keeping_tables(args.keep):
        result = discover_queries()[args.analysis](spark, args.tables)
    if args.output:
        publish_table(result, args.output)
    else:
        result.show(truncate=60)


def _label_set(text: str) -> LabelSet:
    return LabelSet.of(*text.split(","))


def _build_option_group(**flags: tuple[object, str]) -> ArgumentParser:
    """A group of options, each given as its default and its help."""
    group = ArgumentParser(add_help=False)
    for name, (default, text) in flags.items():
        how = (
            {"action": "store_true"}
            if default is False
            else {"type": type(default), "default": default}
        )
        group.add_argument(f"--{name.replace('_', '-')}", help=text, **how)
    return group


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallygrad",
        description="Learn from large text corpora and sparse matrices on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, paths: str, *groups: ArgumentParser) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            parents=groups,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for path in paths.split():
            command.add_argument(path)
        command.set_defaults(run=run)
        return command

    strict = _build_option_group(
        strict=(False, "fail on a malformed line instead of quarantining it")
    )
    seed = _build_option_group(seed=(0, "seed of all random choices"))
    topics = _build_option_group(
        topic_pattern=(
            TOPIC_PATTERN,
            "regular expression that finds the topics among the labels",
        )
    )
    hashing = _build_option_group(
        buckets=(RegressionSettings.n_buckets, "number of hash buckets")
    )
    hashing.add_argument(
        "--labels", type=_label_set, default=LANGUAGES, help="comma-separated labels"
    )
    rates = _build_option_group(
        rate=(RegressionSettings.rate, "learning rate"),
        regularization=(RegressionSettings.regularization, "L2 strength"),
    )
    passes = _build_option_group(
        passes=(RegressionSettings.passes, "passes over the examples"),
        shard_size=(
            RegressionSettings.shard_size,
            "examples that one sequence of steps takes before averaging",
        ),
        legacy=(
            False,
            "use the legacy arithmetic: one model per file, each file read once",
        ),
    )
    descent = _build_option_group(
        blocks=(10, "blocks per side, which is also the number of parallel tasks"),
        step_exponent=(
            DescentSettings.step_exponent,
            "the step of update n is (100 + n) to minus this power",
        ),
        regularization=(DescentSettings.regularization, "L2 strength"),
    )
    descent.add_argument(
        "--save-every", type=int, help="iterations between saves, else at most 10"
    )

    add(load_documents, "input output", strict)
    add(load_ratings, "input output", strict)
    add(bayes_train, "input output", topics, strict).add_argument(
        "files", type=int, help="number of count files"
    )
    add(bayes_merge, "runs output", strict)
    add(bayes_update, "runs stories model", topics, strict)
    skipping = _build_option_group(
        skip_empty_topics=(
            False,
            "leave out the topics that have no documents or no tokens",
        )
    )
    add(bayes_classify, "counts input output", skipping, strict)
    training = add(
        logistic_train, "training test output", hashing, rates, passes, seed, strict
    )
    training.add_argument(
        "--pass-size",
        type=int,
        help="with --legacy: examples per pass, if a file holds several passes",
    )
    training.add_argument(
        "--pass-sizes", help="with --legacy: a Parquet table of file_name and pass_size"
    )
    add(logistic_score, "model test output", hashing, strict)
    sizes = _build_option_group(
        rank=(100, "factors per vector"), iterations=(50, "strata to train")
    )
    factorizing = add(factorize, "input w h", sizes, descent, seed, strict)
    factorizing.add_argument("--work", help="progress folder, else <w>-work")
    more = add(
        factorize_more,
        "ratings model output",
        _build_option_group(iterations=(10, "strata to train")),
        descent,
    )
    more.add_argument(
        "--deal-seed",
        type=int,
        help="deal equal random blocks for every iteration, else go by id",
    )
    fitting = _build_option_group(
        rank=(AveragingSettings.rank, "factors per vector"),
        iterations=(5, "times to train and average"),
        group_size=(GROUP_SIZE, "entries that train together before averaging"),
    )
    add(factorize_fit, "ratings model", fitting, seed)
    add(factorize_export, "model w h")
    add(factorize_import, "w h model")
    searching = _build_option_group(
        top=(10, "movies per user"),
        approximate=(False, "search shortlists, not the whole catalog"),
    )
    add(recommend, "ratings model output", searching)
    for follower in (
        add(stream_bayes, "inbox folder"),
        add(stream_logistic, "inbox folder", hashing, rates),
        add(stream_ratings, "inbox folder"),
    ):
        follower.add_argument(
            "--every",
            help="keep running and look this often, such as '1 minute'; else stop when caught up",
        )
    add(
        old_versions,
        "model",
        _build_option_group(keep=(3, "newest versions to leave out")),
    )
    choices = add(analyze, "").add_subparsers(
        required=True, dest="analysis", metavar="analysis"
    )
    for name, analysis in discover_queries().items():
        purpose = analysis.__doc__.splitlines()[0]
        choice = choices.add_parser(
            name, help=purpose.replace("%", "%%"), description=purpose
        )
        choice.add_argument("tables")
        choice.add_argument(
            "output",
            nargs="?",
            help="folder for the result as a table, else its first rows are shown",
        )
        choice.add_argument(
            "--keep",
            help="folder for the models, reports and summaries that the analysis stores",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1, after a one-line message, if it fails for a foreseen reason."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallygrad").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_scratch(spark):
            args.run(spark, args)
    except TallygradError as error:
        print(f"tallygrad: {error}", file=sys.stderr)
        return 1
    return 0
