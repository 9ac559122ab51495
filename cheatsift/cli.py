"""Find the players who cheat with a plugin, from the text logs of an online game."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cheatsift.conventions import DEFAULT_LOG_FORMAT, LogFormat
from cheatsift.jobs import detection, exports, importing, scoring
from cheatsift.models.classifiers import CLASSIFIERS, DEFAULT_CLASSIFIERS, Classifier
from cheatsift.operators import libsvm
from cheatsift.operators.catalog import Catalog, load_catalog
from cheatsift.operators.parsing import parse_events
from cheatsift.plans.index import get_builtin_queries
from cheatsift.runtime import session_builder
from cheatsift.sinks.parquet import write_table
from cheatsift.sinks.text import DEFAULT_FILES
from cheatsift.sources import raw
from cheatsift.sources.delivered import stream_delivered
from cheatsift.sources.tables import DataFolder, stream_table
from cheatsift.streaming import sessions
from cheatsift.streaming.ingest import LogIngest
from cheatsift.streaming.ledger import union_lines_and_reports
from cheatsift.streaming.monitors import BurstAlerts, HourlyOpCounts
from cheatsift.streaming.online_model import OnlineModel
from cheatsift.streaming.resends import ResendFilter
from cheatsift.streaming.spells import ActivitySpells
from cheatsift.streaming.text_intake import TextIntake

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | None]

_STREAMING_JOBS = {
    "intake": TextIntake,
    "ingest": LogIngest,
    "resends": ResendFilter,
    "sessions": sessions.SessionTotals,
    "features": sessions.LabelledFeatures,
    "verdicts": sessions.SessionScoring,
    "online-model": OnlineModel,
    "hourly-counts": HourlyOpCounts,
    "bursts": BurstAlerts,
    "spells": ActivitySpells,
}
_JOBS_REQUIRING_REPORTS = (sessions.LabelledFeatures, OnlineModel)


def detect(spark: SparkSession, args: Args) -> DataFrame:
    """Build features from raw logs, train and test the classifiers, and write their reports."""
    return detection.run_detection(
        spark,
        raw.RawInputs(args.logs, args.op_lookup, args.plugin_list),
        args.out,
        args.run_stamp,
        classifiers=_get_classifiers(args),
        n_files=args.files,
        strict_dates=args.strict_dates,
        log_format=_build_log_format(args),
    )


def import_inputs(spark: SparkSession, args: Args) -> DataFrame:
    """Add what is new in the log text and the two lookups to the tables that queries read."""
    inputs = raw.RawInputs(args.logs, args.op_lookup, args.plugin_list)
    return importing.import_raw_inputs(spark, inputs, args.out)


def export_features(spark: SparkSession, args: Args) -> None:
    """Write each usable session's label and hourly op rates as LibSVM text."""
    exports.export_features(
        spark,
        raw.RawInputs(args.logs, args.op_lookup, args.plugin_list),
        args.out,
        n_files=args.files,
        strict_dates=args.strict_dates,
        log_format=_build_log_format(args),
    )


def audit(spark: SparkSession, args: Args) -> DataFrame:
    """Write the sessions that pass each stage of validation, and count them."""
    written = exports.export_audits(
        spark,
        args.logs,
        args.op_lookup,
        args.out,
        audits=args.audits,
        n_files=args.files,
        log_format=_build_log_format(args),
    )
    return written.groupBy("audit").count().orderBy("audit")


def retrain(spark: SparkSession, args: Args) -> DataFrame:
    """Train and test the classifiers on stored LibSVM features, without the logs."""
    lines = raw.read_libsvm_text(spark, args.features)
    return detection.retrain(
        lines,
        args.out,
        args.run_stamp,
        classifiers=_get_classifiers(args),
        width=args.width,
    )


def train_model(spark: SparkSession, args: Args) -> None:
    """Fit the SVM on the dates that the plugin list covers, and store it for the score command."""
    scoring.train_model(*_load_scoring_input(spark, args), args.out, args.run_stamp)


def score(spark: SparkSession, args: Args) -> DataFrame:
    """Name suspects on the dates that the plugin list lacks, with a stored SVM."""
    scores = scoring.score_unchecked_dates(
        *_load_scoring_input(spark, args), args.out, args.run_stamp
    )
    return scores.where("suspect").orderBy("score")


def train_stream_model(spark: SparkSession, args: Args) -> None:
    """Fit naive Bayes on stored LibSVM features, and store it for the verdicts stream."""
    lines = raw.read_libsvm_text(spark, args.features)
    examples = exports.load_saved_features(lines, args.out, args.width)
    if not sessions.fit_and_save_bayes_model(examples, args.width, f"{args.out}/bayes"):
        raise SystemExit("No model is stored: the features lack a label.")


def stream(spark: SparkSession, args: Args) -> DataFrame:
    """Keep a table current as files of log lines land. Resumes where it last stopped."""
    job_class = _STREAMING_JOBS[args.job]
    if job_class is LogIngest or (args.landing and job_class is not TextIntake):
        arriving = stream_table(
            spark, _get_required_arg(args, "landing"), "game_log", args.files_per_batch
        )
    else:
        arriving = stream_delivered(
            spark, _get_required_arg(args, "logs"), args.files_per_batch
        )
    if job_class in _JOBS_REQUIRING_REPORTS:
        reports = stream_table(spark, _get_required_arg(args, "reports"), "plugin_list")
        arriving = union_lines_and_reports(arriving, reports)

    if job_class is ResendFilter:
        job = ResendFilter(spark, args.out, _build_log_format(args))
    elif job_class is sessions.SessionScoring:
        job = job_class(
            spark, args.out, _catalog(spark, args), _get_required_arg(args, "model")
        )
    else:
        job = job_class(spark, args.out, _catalog(spark, args))
    job.run(arriving, args.every)
    return job.read()


def query(spark: SparkSession, args: Args) -> DataFrame | None:
    """Run a ready-made query over a folder of Parquet tables."""
    function = get_builtin_queries()[args.name]
    data = DataFolder(args.data, _build_log_format(args))
    if args.out is None:
        return function(spark, data)
    stores = (
        {"out_dir": args.out}
        if "out_dir" in inspect.signature(function).parameters
        else {}
    )
    write_table(function(spark, data, **stores), f"{args.out}/{args.name}")
    return None


def _get_required_arg(args: Args, name: str) -> str:
    if (value := getattr(args, name)) is None:
        raise SystemExit(f"This job needs --{name.replace('_', '-')}.")
    return value


def _build_log_format(args: Args) -> LogFormat:
    return LogFormat(args.year, args.login_op, args.logout_op)


def _get_classifiers(args: Args) -> list[Classifier]:
    return [CLASSIFIERS[name] for name in dict.fromkeys(args.models)]


def _catalog(spark: SparkSession, args: Args) -> Catalog:
    lookup = raw.read_op_lookup_csv(spark, _get_required_arg(args, "op_lookup"))
    return load_catalog(lookup, _build_log_format(args))


def _load_scoring_input(spark: SparkSession, args: Args) -> tuple[DataFrame, Catalog]:
    catalog = _catalog(spark, args)
    events = parse_events(raw.read_log_text(spark, args.logs), catalog)
    plugin_list = raw.read_plugin_list_csv(spark, args.plugin_list)
    return scoring.build_scoring_examples(events, catalog, plugin_list), catalog


def _docstring_summary(documented: object) -> str:
    """The first line of a docstring, in the form that argparse can print."""
    return (
        inspect.getdoc(documented).splitlines()[0].replace("``", "").replace("%", "%%")
    )


_OPTIONS = {
    "--logs": {"help": "file or folder of log text"},
    "--op-lookup": {"help": "header-less CSV of op,player_idx"},
    "--plugin-list": {"help": "header-less CSV of date,player"},
    "--features": {"help": "file or folder of LibSVM text"},
    "--data": {"help": "folder that holds game_log.parquet and the other tables"},
    "--landing": {"help": "folder in which Parquet files of log lines land"},
    "--reports": {"help": "folder in which Parquet files of plugin list entries land"},
    "--model": {"help": "the bayes folder that train-stream-model wrote"},
    "--out": {"help": "folder under which the outputs are kept"},
    "--run-stamp": {
        "help": "name of the run; a new run defaults to the time as yyyyMMddHHmmss"
    },
    "--models": {
        "nargs": "+",
        "choices": list(CLASSIFIERS),
        "default": [classifier.name for classifier in DEFAULT_CLASSIFIERS],
    },
    "--audits": {
        "nargs": "+",
        "choices": list(exports.AUDITS),
        "default": list(exports.AUDITS),
    },
    "--files": {
        "type": lambda text: text if text == "auto" else int(text),
        "default": DEFAULT_FILES,
        "help": "text files per output, or auto for about 512 MB each; five by default",
    },
    "--width": {
        "type": int,
        "default": libsvm.SAVED_WIDTH,
        "help": "slots per stored vector",
    },
    "--strict-dates": {
        "action": "store_true",
        "help": "fail on a date the plugin list lacks",
    },
    "--every": {"help": "keep running, with an interval such as '5 minutes'"},
    "--files-per-batch": {
        "type": int,
        "help": "take a backlog in batches of this many files",
    },
    "--year": {
        "type": int,
        "default": DEFAULT_LOG_FORMAT.year,
        "help": "year of the log's stamps",
    },
    "--login-op": {"default": DEFAULT_LOG_FORMAT.login_op},
    "--logout-op": {"default": DEFAULT_LOG_FORMAT.logout_op},
}


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, described by that job's docstring."""
    parser = argparse.ArgumentParser(prog="cheatsift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, required: str, optional: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=_docstring_summary(command),
            description=_docstring_summary(command),
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for flag in required.split():
            subparser.add_argument(flag, required=True, **_OPTIONS[flag])
        for flag in optional.split():
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    def add_choice(
        subparser: argparse.ArgumentParser, name: str, choices: dict
    ) -> None:
        listing = "\n".join(
            f"{key}: {_docstring_summary(value)}" for key, value in choices.items()
        )
        subparser.add_argument(
            name, choices=list(choices), metavar=name.upper(), help=listing
        )

    inputs = "--logs --op-lookup --plugin-list --out"
    log_format = "--year --login-op --logout-op"
    add(detect, inputs, f"--run-stamp --models --files --strict-dates {log_format}")
    add(import_inputs, inputs, "")
    add(export_features, inputs, f"--files --strict-dates {log_format}")
    add(audit, "--logs --op-lookup --out", f"--audits --files {log_format}")
    add(retrain, "--features --out", "--run-stamp --models --width")
    add(train_model, inputs, f"--run-stamp {log_format}")
    add(score, f"{inputs} --run-stamp", log_format)
    add(train_stream_model, "--features --out", "--width")
    stream_options = (
        "--logs --landing --op-lookup --reports --model --every --files-per-batch"
    )
    add_choice(
        add(stream, "--out", f"{stream_options} {log_format}"), "job", _STREAMING_JOBS
    )
    add_choice(
        add(query, "--data", f"--out {log_format}"), "name", get_builtin_queries()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cheatsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    if (result := args.command(spark, args)) is not None:
        result.show(truncate=60)
