"""The catalogue of distinct publications: records of one paper, found by shared identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubtrace.functions.values import complete_partial_date
from pubtrace.operators.graph import connected_components
from pubtrace.session import materialize


def publication_records(manual: DataFrame, verified: DataFrame) -> DataFrame:
    """``(doi, pmid, published, numbers)`` of every result record.

    DOIs are in lower case; identifiers have no spaces at their ends, and an empty one is NULL.
    """
    def identifier(name: str):
        return F.nullif(F.trim(F.lower(name) if name == "doi" else F.col(name)), F.lit("")).alias(name)

    return manual.select(identifier("doi"), identifier("pmid"), F.col("date_publication").alias("published"),
                         F.array_compact(F.array("trialid")).alias("numbers")).unionByName(
        verified.select(identifier("doi"), identifier("pmid"), complete_partial_date(F.col("date_publication")).alias("published"),
                        F.array_compact(F.array("trn_1", "trn_2")).alias("numbers")))


def catalogue(manual: DataFrame, verified: DataFrame) -> DataFrame:
    """One row per publication: records that share a DOI or a PMID, through chains of any length.

    Records are first counted per DOI, PMID and trial number, before any shuffle of single records, so a paper with
    very many records is as small as any other. These entries are the nodes of a graph whose keys are the identifiers.
    An entry that shares neither identifier is a publication as it stands, and so is a record without identifiers.
    """
    records = publication_records(manual, verified)
    named = F.col("doi").isNotNull() | F.col("pmid").isNotNull()
    # A record with two numbers has two entries, which its identifiers join again; it counts in the first.
    numbered = records.where(named).select("doi", "pmid", "published", F.posexplode_outer("numbers").alias("place", "number"))
    entries = materialize(numbered.groupBy("doi", "pmid", "number").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_records"), F.min("published").alias("first_publication"))
        .withColumn("entry", F.monotonically_increasing_id()), "publications").where("entry IS NOT NULL")
    keys = F.array_compact(F.array(F.concat(F.lit("doi:"), "doi"), F.concat(F.lit("pmid:"), "pmid")))
    papers = connected_components(entries.select("entry", F.explode(keys).alias("key")), "entry", "key", alone=False)
    merged = entries.join(papers, "entry").groupBy("component").agg(
        F.min("doi").alias("doi"), F.min("pmid").alias("pmid"), F.sum("n_records").alias("n_records"),
        F.count_distinct("doi").alias("n_dois"), F.count_distinct("pmid").alias("n_pmids"), F.count_distinct("number").alias("n_trns"),
        F.min("first_publication").alias("first_publication"))

    def single(rows: DataFrame, n_trns: Column) -> DataFrame:
        return rows.select("doi", "pmid", "n_records", *[F.col(c).isNotNull().cast("long").alias(f"n_{c}s") for c in ("doi", "pmid")],
                           n_trns.cast("long").alias("n_trns"), "first_publication")

    unshared = single(entries.join(papers, "entry", "left_anti"), F.col("number").isNotNull())
    unnamed = single(records.where(~named).select("*", F.lit(1).cast("long").alias("n_records"), F.col("published").alias("first_publication")),
                     F.size(F.array_distinct("numbers")))
    return merged.select(*unshared.columns).unionByName(unshared).unionByName(unnamed)
