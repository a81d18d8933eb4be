"""The command line: one subcommand per job, each on a folder of input tables and a store."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame

from tillwatch.jobs import (
    alerts,
    checkout,
    dashboards,
    drill,
    drop_folder,
    ensemble,
    hybrid,
    ingest,
    lookups,
    minute_totals,
    monitor,
    requests,
    views,
)
from tillwatch.session import build_session, run_concurrently
from tillwatch.settings import (
    AlertSettings,
    CheckoutSettings,
    EnsembleSettings,
    HybridSettings,
    StreamSettings,
)
from tillwatch.sources import landing
from tillwatch.sources.store import Store
from tillwatch.sources.tables import stream_table
from tillwatch.streaming import (
    baselines,
    detection,
    dropouts,
    intake,
    minutes,
    stages,
    workers,
)
from tillwatch.streaming.arrival_clock import declare_complete

Options = argparse.Namespace

DASHBOARDS = {
    "hybrid": dashboards.refresh_hybrid,
    "volumes": dashboards.refresh_volumes,
    "minutes": dashboards.refresh_minutes,
    "ensemble": dashboards.refresh_ensemble,
    "checkout": dashboards.refresh_checkout_report,
}
LOOKUPS = (
    lookups.search,
    lookups.queue,
    lookups.stats,
    lookups.history,
    lookups.counts,
    lookups.statuses,
)


def _answer_requests(
    feed: DataFrame, store: Store, settings: HybridSettings, waits: StreamSettings
) -> list[stages.Stage]:
    fixed = requests.get_baselines(store)
    return intake.answer_requests(feed, store, fixed, settings, waits.remember_for)


# Each streaming job with the input tables that it follows and the settings that it takes.
STREAMS = {
    "files": (intake.load_files, ["landing_files"], []),
    "minutes": (minutes.close_minutes, ["status_counts"], [StreamSettings]),
    "rolling-features": (
        minutes.track_rolling_features,
        ["status_counts"],
        [StreamSettings],
    ),
    "auth-rates": (
        minutes.match_auth_rates,
        ["status_counts", "auth_code_counts"],
        [StreamSettings],
    ),
    "baselines": (baselines.track_baselines, ["status_counts"], []),
    "requests": (
        _answer_requests,
        ["evaluation_requests"],
        [HybridSettings, StreamSettings],
    ),
    "hybrid": (detection.detect_hybrid, ["status_counts"], [HybridSettings]),
    "ensemble": (
        detection.detect_ensemble,
        ["status_counts", "auth_code_counts"],
        [EnsembleSettings],
    ),
    "alerts": (intake.dispatch_alerts, ["hybrid_verdicts"], [AlertSettings]),
    "dropouts": (
        dropouts.watch_terminals,
        ["terminal_sales"],
        [CheckoutSettings, StreamSettings],
    ),
}

# These keep what they receive as their history, which would repeat the input tables' rows.
_JOBS_WITH_OWN_HISTORY = ("hybrid", "ensemble")


def _add_options(
    parser: argparse.ArgumentParser, defaults: Mapping[str, object]
) -> None:
    """Add an option for each name, which is read as the type of its default."""
    for name, default in defaults.items():
        if isinstance(default, bool):
            reading = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            reading = {"type": lambda names: tuple(map(str.strip, names.split(",")))}
        else:
            reading = {"type": str if default is None else type(default)}
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **reading
        )


def _build_settings(kind: type, options: Options):
    return kind(**{field.name: getattr(options, field.name) for field in fields(kind)})


def _load(store: Store, options: Options) -> DataFrame | None:
    ingest.quarantine_bad_lines(store)
    report = (
        ingest.reload_inputs(store) if options.replace else ingest.load_new_files(store)
    )
    if options.drop_folder:
        drop_folder.load(store, landing.dropped_files(store.spark, options.drop_folder))
    return report


def _load_paths(store: Store, options: Options) -> DataFrame:
    paths = {
        name: given for name in landing.LAYOUTS if (given := getattr(options, name))
    }
    if not paths:
        raise ValueError(
            f"give files of at least one layout: {', '.join(landing.LAYOUTS)}"
        )
    return ingest.reload_from_paths(store, paths, options.merchant_id)


def _fit_from_files(
    store: Store, options: Options, settings: HybridSettings
) -> DataFrame:
    if options.drop_folder:
        counts = landing.dropped_history_counts(store.spark, options.drop_folder)
    else:
        counts = landing.history_counts(store.read("landing_files"))
    hybrid.fit_and_save(store, counts, options.model, settings)
    store.read("history_summary").show()
    return store.read("history_top_criticals").orderBy("place")


def _get_parameter_defaults(lookup: Callable) -> dict[str, object]:
    _, *parameters = inspect.signature(lookup).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _look_up(lookup: Callable, store: Store, options: Options) -> DataFrame:
    return lookup(
        store,
        **{name: getattr(options, name) for name in _get_parameter_defaults(lookup)},
    )


def _query_views(store: Store, options: Options) -> DataFrame:
    views.register_views(store)
    return store.spark.sql(options.statement)


def _drill(store: Store, options: Options) -> DataFrame:
    injected = drill.AlertDrill(store)
    if options.wait and not injected.wait(options.wait):
        injected.report().show(options.rows, truncate=False)
        raise TimeoutError(
            f"not every spike was judged and alerted within {options.wait} seconds"
        )
    return injected.report()


def _evaluate(store: Store, options: Options, settings: HybridSettings) -> DataFrame:
    saved = options.saved_baselines
    store.table("request_answers").replace(requests.evaluate(store, settings, saved))
    if options.alert_on:
        requests.enqueue_immediate_alerts(store, options.alert_on, settings, saved)
    return store.read("request_answers")


def _refresh(store: Store, options: Options) -> None:
    for name in options.only:
        DASHBOARDS[name](store)


def _compact(store: Store, options: Options) -> dict:
    table = store.table(options.table)
    table.compact()
    return {
        "superseded": [f"{table.folder.path}/{old}" for old in table.versions()[:-1]]
    }


def _run_stages(
    job: Sequence[stages.Stage], options: Options, interval: float = 10
) -> None:
    if options.once:
        return stages.drain(job)
    for query in cycle(stages.start(job, options.interval or interval)):
        if query.awaitTermination(1):
            return


def _watch(store: Store, options: Options) -> None:
    _run_stages(intake.watch_drop_folder(options.drop_folder, store), options)


def _stream(store: Store, options: Options, *_: object) -> None:
    build, tables, kinds = STREAMS[options.job]
    feeds = [stream_table(store.spark, options.data, table) for table in tables]
    target = (
        Store(store.spark, store.root)
        if options.job in _JOBS_WITH_OWN_HISTORY
        else store
    )
    job = build(*feeds, target, *(_build_settings(kind, options) for kind in kinds))
    _run_stages(job, options, workers.INTERVAL_SECONDS.get(options.job, 10))


def _run_workers(store: Store, options: Options, *settings: object) -> None:
    every = workers.build(store, *settings, with_commands=options.with_commands)
    intervals = {name: getattr(options, f"{name}_interval") for name in every}
    running = workers.start({name: every[name] for name in options.only}, intervals)
    run_concurrently(
        store.spark, (query.awaitTermination for query in running.values())
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Payment monitoring on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        name: str, purpose: str, run: Callable, *kinds: type
    ) -> argparse.ArgumentParser:
        sub = subcommands.add_parser(name, help=purpose, description=purpose)
        sub.add_argument(
            "--data", required=True, help="folder of input tables; only read"
        )
        sub.add_argument(
            "--store", required=True, help="folder of the tables that jobs write"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="how many rows of a result to print"
        )
        _add_options(
            sub, {field.name: field.default for kind in kinds for field in fields(kind)}
        )
        sub.set_defaults(run=run, kinds=kinds)
        return sub

    def job(name: str, purpose: str, run: Callable, *kinds: type) -> None:
        command(
            name, purpose, lambda store, _, *settings: run(store, *settings), *kinds
        )

    sub = command(
        "load", "load the waiting CSV files and quarantine their bad lines", _load
    )
    sub.add_argument(
        "--replace", action="store_true", help="replace the input tables' contents"
    )
    sub.add_argument(
        "--drop-folder", help="also take in layout=*/merchant_id=*/*.csv from here"
    )
    sub = command(
        "load-paths", "replace input tables by plain CSV files of any size", _load_paths
    )
    for layout in landing.LAYOUTS:
        sub.add_argument(
            f"--{layout}", nargs="+", metavar="PATH", help=f"{layout} files"
        )
    sub.add_argument(
        "--merchant-id", type=int, required=True, help="whose files these are"
    )
    job(
        "learn-baselines",
        "save baselines from history files",
        ingest.learn_baselines_from_files,
    )
    sub = command(
        "merge-counts",
        "merge each day's arrivals into the stored minute totals",
        lambda store, options: minute_totals.merge_daily_arrivals(
            store, options.before
        ),
    )
    sub.add_argument(
        "--before", required=True, help="the first day that is not complete yet"
    )

    job(
        "hybrid-history",
        "fit the hybrid detector",
        hybrid.detect_history,
        HybridSettings,
    )
    sub = command(
        "hybrid-fit",
        "fit and save it from history files",
        _fit_from_files,
        HybridSettings,
    )
    sub.add_argument("--model", required=True, help="an unused folder for the model")
    sub.add_argument(
        "--drop-folder", help="read layout=status/merchant_id=*/*.csv from here"
    )
    sub = command(
        "hybrid-score",
        "judge the counts with a saved model",
        lambda store, options: hybrid.score_with_saved_model(store, options.model),
    )
    sub.add_argument("--model", required=True, help="the folder of the model")
    job(
        "hybrid-cycle",
        "refit, and judge new timestamps",
        hybrid.run_cycle,
        HybridSettings,
    )
    job(
        "ensemble-history",
        "fit the ensemble",
        ensemble.detect_history,
        EnsembleSettings,
    )
    job(
        "ensemble-cycle",
        "judge new minutes and close gaps",
        ensemble.run_cycle,
        EnsembleSettings,
    )
    job(
        "audit-neighbours",
        "measure neighbour recall",
        ensemble.audit_neighbours,
        EnsembleSettings,
    )
    job(
        "migrate",
        "bring stored ensemble verdicts to the current layout",
        ensemble.migrate,
    )
    sub = command("evaluate", "answer the scoring requests", _evaluate, HybridSettings)
    sub.add_argument(
        "--alert-on", nargs="+", metavar="CHANNEL", help="alert on anomalies at once"
    )
    sub.add_argument(
        "--saved-baselines", action="store_true", help="use those of learn-baselines"
    )

    job(
        "alert-cycle",
        "log receipts and dispatch pending alerts",
        alerts.run_cycle,
        AlertSettings,
    )
    job(
        "apply-commands",
        "carry out operators' commands",
        alerts.apply_commands,
        AlertSettings,
    )
    job("settle", "log the answered messages of alert_outbox", alerts.settle_outbox)
    job(
        "checkout",
        "go from checkout files to conclusions",
        checkout.review_files,
        CheckoutSettings,
    )
    job(
        "monitor",
        "go from landed files to alerts",
        monitor.run,
        HybridSettings,
        AlertSettings,
    )
    sub = command("dashboards", "refresh the card tables", _refresh)
    sub.add_argument("--only", nargs="+", choices=DASHBOARDS, default=list(DASHBOARDS))
    command("compact", "fold a table's batches into one", _compact).add_argument(
        "table"
    )

    for lookup in LOOKUPS:
        sub = command(
            lookup.__name__,
            lookup.__doc__.lower().rstrip("."),
            partial(_look_up, lookup),
        )
        _add_options(sub, _get_parameter_defaults(lookup))
    command("sql", "query the monitoring views", _query_views).add_argument("statement")
    sub = command(
        "drill", "inject a spike per merchant and wait for the workers' alerts", _drill
    )
    sub.add_argument(
        "--wait", type=float, default=drill.TIMEOUT_SECONDS, metavar="SECONDS"
    )

    detectors_and_alerts = (HybridSettings, EnsembleSettings, AlertSettings)
    sub = command(
        "workers", "keep the three workers running", _run_workers, *detectors_and_alerts
    )
    names = list(workers.INTERVAL_SECONDS)
    sub.add_argument("--only", nargs="+", choices=names, default=names)
    sub.add_argument(
        "--with-commands", action="store_true", help="also apply operators' commands"
    )
    for name, seconds in workers.INTERVAL_SECONDS.items():
        sub.add_argument(
            f"--{name}-interval", type=float, default=seconds, metavar="SECONDS"
        )

    of_streams = (*detectors_and_alerts, CheckoutSettings, StreamSettings)
    stream = command("stream", "run a streaming job", _stream, *of_streams)
    stream.add_argument("job", choices=STREAMS)
    watch = command("watch", "load the files of a drop folder as they land", _watch)
    watch.add_argument("drop_folder", help="holds layout=*/merchant_id=*/*.csv")
    for sub in (stream, watch):
        sub.add_argument(
            "--interval", type=float, metavar="SECONDS", help="pause between batches"
        )
        sub.add_argument("--once", action="store_true", help="catch up and stop")
    sub = command(
        "heartbeat",
        "let streams close what is due although their feeds are silent",
        lambda store, options: declare_complete(store, options.through),
    )
    sub.add_argument(
        "through", help="the time up to which all arrivals have been handled"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand, and print its report or the first rows of its result."""
    options = build_parser().parse_args(arguments)
    settings = [_build_settings(kind, options) for kind in options.kinds]
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    result = options.run(
        Store(build_session(), options.store, options.data), options, *settings
    )
    if isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)
    elif result is not None:
        print(json.dumps(result, default=str))
