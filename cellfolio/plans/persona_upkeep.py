"""Incrementally update the subscriber table from late probe files without rereading the feeds.

The store also keeps the totals that the table was derived from. Late records are added to those
totals, and only the affected MSISDNs are recomputed and upserted.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellfolio.operators.joins import join_lookup
from cellfolio.operators.rows import sum_by_key, union_by_name
from cellfolio.radio.coverage import compute_coverage_metrics, compute_coverage_totals
from cellfolio.session import run_concurrently
from cellfolio.signalling.drops import count_drops
from cellfolio.sources.probes import parse_feed_records, get_rejected_lines
from cellfolio.storage.ledger import claim_new_deliveries
from cellfolio.storage.store import Store, Table
from cellfolio.storage.upserts import KeyedTable
from cellfolio.storage.workspace import materialise
from cellfolio.subscribers.persona import (
    PersonaSources,
    SiteRules,
    assemble_persona,
    build_customers,
)
from cellfolio.traffic.quality import compute_http_metrics, aggregate_http_totals

PERSONA = KeyedTable("persona", key=("msisdn",))
CUSTOMERS = Table("customers")
HTTP_TOTALS = Table("http_totals")
DROP_TOTALS = Table("drop_totals")
COVERAGE_TOTALS = Table("coverage_totals")
QUARANTINE = Table("quarantine")


def create(
    sources: PersonaSources,
    as_of: date,
    store_path: str,
    rules: SiteRules = SiteRules(),
) -> None:
    """Write the first version of the table."""
    store = Store(sources.contracts.sparkSession, store_path)
    if store.version:
        raise FileExistsError(f"{store_path} already holds a subscriber table")
    feeds = (sources.http, sources.signalling, sources.samples)
    customers, (http_totals, drop_totals, coverage_totals) = run_concurrently(
        store.spark,
        lambda: store.append(
            CUSTOMERS, build_customers(sources.contracts, sources.billing, as_of)
        ),
        lambda: _append_totals(store, *feeds, sources.sites, rules),
    )
    persona = assemble_persona(
        customers,
        compute_http_metrics(http_totals),
        drop_totals,
        compute_coverage_metrics(coverage_totals),
    )
    PERSONA.upsert(store, persona)
    store.commit(rules=asdict(rules))


def refresh(lines: DataFrame, sites: DataFrame, store_path: str) -> bool:
    """Ingest lines from unprocessed probe files and return whether there were any."""
    store = Store(lines.sparkSession, store_path)
    customers = store.read(CUSTOMERS)
    new_lines = claim_new_deliveries(store, lines, "file_name")
    if new_lines is None:
        return False
    store.append(QUARANTINE, get_rejected_lines(new_lines))
    feeds = (parse_feed_records(new_lines, feed) for feed in ("http", "mme", "mr"))
    late_http, late_drops, late_coverage = _append_totals(
        store, *feeds, sites, SiteRules(**store.notes["rules"])
    )

    drop_totals = store.read(DROP_TOTALS)
    late_coverage_sims = _filter_by_keys(
        drop_totals, "imsi", late_coverage.select("xdr_imsi")
    )
    candidate_msisdns = union_by_name(
        *(df.select("msisdn") for df in (late_http, late_drops, late_coverage_sims))
    )
    affected_customers = materialise(
        _filter_by_keys(customers, "msisdn", candidate_msisdns), "numbers"
    )

    msisdns = affected_customers.select("msisdn")
    http_totals = sum_by_key(
        _filter_by_keys(store.read(HTTP_TOTALS), "msisdn", msisdns), "msisdn"
    )
    drops = materialise(
        sum_by_key(_filter_by_keys(drop_totals, "msisdn", msisdns), "imsi", "msisdn"),
        "sim-numbers",
    )
    coverage_totals = _filter_by_keys(
        store.read(COVERAGE_TOTALS), "xdr_imsi", drops.select("imsi")
    )
    coverage = compute_coverage_metrics(sum_by_key(coverage_totals, "xdr_imsi"))
    PERSONA.upsert(
        store,
        assemble_persona(
            affected_customers, compute_http_metrics(http_totals), drops, coverage
        ),
    )
    store.tidy()
    store.commit()
    return True


def read_current_persona(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the subscriber table as of the last committed refresh."""
    return PERSONA.read(Store(spark, store_path))


def _filter_by_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the single-column ``keys_df``: broadcast if small, otherwise salted."""
    return join_lookup(df, keys_df.toDF(key).distinct(), key, "left_semi")


def _append_totals(
    store: Store,
    http: DataFrame,
    signalling: DataFrame,
    samples: DataFrame,
    sites: DataFrame,
    rules: SiteRules,
) -> list[DataFrame]:
    """Aggregate each feed's records, append the totals to the store and return them."""
    return run_concurrently(
        store.spark,
        lambda: store.append(HTTP_TOTALS, aggregate_http_totals(http)),
        lambda: store.append(
            DROP_TOTALS, count_drops(signalling, sites, **asdict(rules))
        ),
        lambda: store.append(
            COVERAGE_TOTALS, compute_coverage_totals(samples, sites, rules.dedupe_sites)
        ),
    )
