"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import DataFrame

from cellfolio.audits import queries as audits
from cellfolio.ingest import queries as ingest
from cellfolio.models import queries as models
from cellfolio.network import queries as network
from cellfolio.plans import queries as plans
from cellfolio.radio import queries as radio
from cellfolio.signalling import queries as signalling
from cellfolio.sources.layouts import (
    HTTP,
    LTE_COUNTERS,
    MEASUREMENTS,
    PROBE_LINES,
    SIGNALLING,
    SITES,
    Layout,
)
from cellfolio.streaming import (
    drop_bursts,
    hospital_alerts,
    lte_kpi,
    payment_windows,
    payments_near_drops,
    probe_routing,
    signalling_dedup,
    sim_coverage,
)
from cellfolio.subscribers import queries as subscribers
from cellfolio.traffic import queries as traffic

# Every function defined in a ``queries`` module is registered as a job over a directory of tables.
TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        network,
        radio,
        signalling,
        traffic,
        subscribers,
        models,
        audits,
        ingest,
        plans,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job) and job.__module__ == module.__name__
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's module and its ``start`` inputs: streaming tables first, then static."""

    module: ModuleType
    streamed: tuple[Layout, ...]
    static: tuple[Layout, ...] = ()


STREAM_JOBS = {
    "probe_routing": StreamJob(probe_routing, (PROBE_LINES,)),
    "signalling_dedup": StreamJob(signalling_dedup, (SIGNALLING,)),
    "lte_kpi": StreamJob(lte_kpi, (LTE_COUNTERS,)),
    "payment_windows": StreamJob(payment_windows, (HTTP,)),
    "sim_coverage": StreamJob(sim_coverage, (MEASUREMENTS,), (SITES,)),
    "hospital_alerts": StreamJob(hospital_alerts, (SIGNALLING,), (SITES,)),
    "drop_bursts": StreamJob(drop_bursts, (SIGNALLING,)),
    "payments_near_drops": StreamJob(payments_near_drops, (SIGNALLING, HTTP)),
}
