"""The invoice fact table: cleaned headers and lines of all lands, matched and
enriched with product groups and thumbnails.

The job is one lazy plan over all lands. Its stages are exposed separately so
they can be inspected and reused:

    prepared_headers   parse the order date, keep orders from the cutoff on,
                       normalise invoice and customer numbers
    thumbnail_dimension  one thumbnail per article, the first feed winning
    prepared_lines     normalise invoice numbers, trim articles, add the
                       thumbnail, flip quantities of negative-price lines
    article_dimension  one product group code and name per article
    header_line_join   lines matched to headers within each land
    invoice_facts      the distinct, enriched fact rows

Plan shape: the two article-keyed lookups are merged into one dimension so
the fact side takes a single lookup join (broadcast while the dimension's
row bound, taken from its inputs' row counts, is under the broadcast
threshold; a shuffle join beyond it). Repeats are then removed from headers and
lines, before they meet on (land, invoice number): a fact holds all columns of
its header and its line, so distinct headers and lines give distinct facts, and
the facts themselves, which may be far more, are neither shuffled nor compared.

``legacy=True`` reproduces the old job's accidents for comparisons with the
files it produced: literal '.0' removal anywhere, nulls turned into the text
'nan' (so null invoice numbers of one land match each other), a null feed
article matching null line articles, and articles deduplicated before
trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.text import (
    LAST_DATE,
    WHITESPACE_SQL,
    code_normal_form,
    legacy_norm,
    legacy_text,
    norm,
    strip_ws,
    valid_order_date,
    year_prefix_filter,
)
from kontor.operators.dedup import first_per_key
from kontor.operators.joins import broadcast_within
from kontor.sources.feeds import parse_feed_lines
from kontor.sources.tables import read_table
from kontor.sources.workbook import FIRST_SHEET, read_first_sheet

CUTOFF = "2023-01-01"

HEADER_COLUMNS = ["land", "rec_no", "RECH_NR", "AUF_ANLAGE", "VERWEIS", "AUFTRAG_NR", "HERKUNFT", "TYP",
                  "DATUM", "MEDIACODE", "NUMMER"]
LINE_COLUMNS = ["land", "rec_no", "RECHNUNG", "ART_NR", "MENGE", "PREIS", "PROJEKT", "GROESSE", "FARBE", "MWST",
                "EK", "BEZEICHNG", "RETOUREGRD", "RETOUREART", "RECH_ART", "RABATT", "Thumbnail"]
FACT_COLUMNS = ["VERWEIS", "AUFTRAG_NR", "HERKUNFT", "TYP", "DATUM", "MEDIACODE", "NUMMER", "AUF_ANLAGE",
                "RECHNUNG", "PROJEKT", "ART_NR", "GROESSE", "FARBE", "MENGE", "PREIS", "MWST", "WG", "WG_NAME",
                "EK", "BEZEICHNG", "RETOUREGRD", "RETOUREART", "RECH_ART", "RABATT", "Thumbnail", "land"]

# Identifier widths: invoice 12, customer 10, order 9.
INVOICE_WIDTH, CUSTOMER_WIDTH, ORDER_WIDTH = 12, 10, 9

# Parts into which a land's lines without an invoice number are dealt in legacy mode.
SLICES = 64


def _key(legacy: bool):
    return legacy_norm if legacy else norm


# --------------------------------------------------------------------------
# DataFrame-level stages
# --------------------------------------------------------------------------

def prepare_headers(headers: DataFrame, cutoff: str = CUTOFF, legacy: bool = False) -> DataFrame:
    """Headers dated from ``cutoff`` on, with ISO order date and padded numbers."""
    key = _key(legacy)
    order_day = valid_order_date(F.col("AUF_ANLAGE"), cutoff)
    kept = headers.where(year_prefix_filter(F.col("AUF_ANLAGE"), cutoff)).where(order_day.isNotNull())
    return kept.select(
        "land",
        "rec_no",
        key(F.col("RECH_NR"), INVOICE_WIDTH).alias("RECH_NR"),
        F.date_format(order_day, "yyyy-MM-dd").alias("AUF_ANLAGE"),
        "VERWEIS",
        "AUFTRAG_NR",
        "HERKUNFT",
        "TYP",
        "DATUM",
        "MEDIACODE",
        key(F.substring("VERWEIS", 3, 10), CUSTOMER_WIDTH).alias("NUMMER"),
    )


def thumbnail_dim(feed_lines: DataFrame, legacy: bool = False) -> DataFrame:
    """One (ART_NR, Thumbnail) per trimmed article; feed 1 before feed 2, then
    line order; the first line wins whole, even with a null thumbnail."""
    parsed = parse_feed_lines(feed_lines).select(
        strip_ws(F.col("ProdIndex")).alias("ART_NR"), "feed", "line_no", "Thumbnail"
    )
    if legacy:
        parsed = parsed.where(F.col("ART_NR").isNull() | (F.col("ART_NR") != ""))
    else:
        parsed = parsed.where(F.col("ART_NR").isNotNull() & (F.col("ART_NR") != ""))
    return first_per_key(parsed, ["ART_NR"], ["feed", "line_no"]).select("ART_NR", "Thumbnail")


def clean_lines(lines: DataFrame, legacy: bool = False) -> DataFrame:
    """Line repairs that need no lookup: invoice number, article, quantity sign."""
    key = _key(legacy)
    return lines.withColumns(
        {
            "RECHNUNG": key(F.col("RECHNUNG"), INVOICE_WIDTH),
            "ART_NR": strip_ws(F.col("ART_NR")),
            "MENGE": F.when(F.col("PREIS") < 0, -F.col("MENGE")).otherwise(F.col("MENGE")),
        }
    )


def with_products(facts: DataFrame, dim: DataFrame, legacy: bool = False) -> DataFrame:
    """Left lookup by ART_NR. Null articles match nothing, except in legacy
    mode, where they match a null feed article."""
    d = dim.withColumnRenamed("ART_NR", "_dim_art")
    cond = facts["ART_NR"].eqNullSafe(d["_dim_art"]) if legacy else facts["ART_NR"] == d["_dim_art"]
    return facts.join(d, cond, "left").drop("_dim_art")


def prepare_lines(lines: DataFrame, thumbs: DataFrame, legacy: bool = False) -> DataFrame:
    """Cleaned lines with their thumbnail; the row count equals the input's."""
    return with_products(clean_lines(lines, legacy), thumbs, legacy).select(*LINE_COLUMNS)


def article_dim(articles: DataFrame, product_groups: DataFrame, legacy: bool = False) -> DataFrame:
    """(ART_NR, WG, WG_NAME) per trimmed article; first by article rec_no, then
    workbook row. In legacy mode deduplication happens before trimming, so
    padded twins survive as separate rows."""
    sheet = read_first_sheet(product_groups, FIRST_SHEET)
    code = legacy_text if legacy else code_normal_form
    groups = sheet.select(code(F.col("WG_CODE")).alias("_code"), "row_no", "WG_NAME").where(
        F.col("_code").isNotNull()
    )
    arts = articles.select("rec_no", "NUMMER", code(F.col("WARENGR")).alias("WG"))
    cand = arts.join(groups, arts["WG"] == groups["_code"], "left").select(
        "NUMMER", "WG", "WG_NAME", "rec_no", "row_no"
    )
    if legacy:
        firsts = first_per_key(cand.where(F.col("NUMMER").isNotNull()), ["NUMMER"], ["rec_no", "row_no"])
        out = firsts.select(strip_ws(F.col("NUMMER")).alias("ART_NR"), "WG", "WG_NAME")
        return out.where(F.col("ART_NR") != "")
    cand = cand.select(strip_ws(F.col("NUMMER")).alias("ART_NR"), "WG", "WG_NAME", "rec_no", "row_no")
    cand = cand.where(F.col("ART_NR").isNotNull() & (F.col("ART_NR") != ""))
    return first_per_key(cand, ["ART_NR"], ["rec_no", "row_no"]).select("ART_NR", "WG", "WG_NAME")


def join_headers_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join within each land on RECH_NR = RECHNUNG (nulls never match).

    ``land`` is taken from the line side so that the join's hash partitioning
    on (land, RECHNUNG) stays visible to later operators.
    """
    h = headers.withColumnRenamed("rec_no", "rec_no_x").withColumnRenamed("land", "_h_land")
    l = lines.withColumnRenamed("rec_no", "rec_no_y")
    joined = l.join(h, (l["land"] == h["_h_land"]) & (l["RECHNUNG"] == h["RECH_NR"]), "inner")
    header_cols = ["rec_no_x"] + [c for c in HEADER_COLUMNS if c not in ("land", "rec_no")]
    line_cols = ["rec_no_y"] + [c for c in lines.columns if c not in ("land", "rec_no")]
    return joined.select("land", *header_cols, *line_cols)


def product_dimension(feed_lines: DataFrame, articles: DataFrame, product_groups: DataFrame,
                      legacy: bool = False) -> DataFrame:
    """Thumbnails and product groups merged into one article-keyed dimension.

    Both inputs hold one row per article, so the merge is a union grouped by
    article: its size estimate stays the sum of the inputs, which lets the
    planner broadcast the dimension exactly while it is under the broadcast
    threshold (an outer join would be estimated as the product). In legacy
    mode padded twins of an article must fan out, so the outer join stays.
    """
    if not legacy:
        none = F.lit(None).cast("string")
        thumbs = thumbnail_dim(feed_lines).select("ART_NR", "Thumbnail", none.alias("WG"), none.alias("WG_NAME"))
        arts = article_dim(articles, product_groups).select("ART_NR", none.alias("Thumbnail"), "WG", "WG_NAME")
        return thumbs.unionByName(arts).groupBy("ART_NR").agg(
            *[F.max(c).alias(c) for c in ("Thumbnail", "WG", "WG_NAME")])
    thumbs = thumbnail_dim(feed_lines, legacy).withColumnRenamed("ART_NR", "_t_art")
    arts = article_dim(articles, product_groups, legacy).withColumnRenamed("ART_NR", "_a_art")
    cond = thumbs["_t_art"].eqNullSafe(arts["_a_art"]) if legacy else thumbs["_t_art"] == arts["_a_art"]
    merged = thumbs.join(arts, cond, "full_outer")
    # Twins of the same group would repeat their lines.
    return merged.select(F.coalesce("_t_art", "_a_art").alias("ART_NR"), "Thumbnail", "WG", "WG_NAME").distinct()


def dimension_byte_bound(feed_lines: DataFrame, articles: DataFrame, product_groups: DataFrame) -> int:
    """A proven upper bound on the merged dimension's bytes.

    Every dimension row comes from a feed line (article and thumbnail are
    cut from it) or an article row (article number and code, plus one group
    name). Three small aggregations over the dimension inputs, never the
    facts.
    """
    from kontor.operators.joins import ROW_OVERHEAD_BYTES

    n = F.count(F.lit(1))
    feeds = feed_lines.agg(F.coalesce(F.sum(F.octet_length("line")), F.lit(0)), n).first()
    arts = articles.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("NUMMER"), F.lit(0))
                                         + F.coalesce(F.octet_length("WARENGR"), F.lit(0))), F.lit(0)), n).first()
    name = product_groups.agg(F.coalesce(F.max(F.octet_length("WG_NAME")), F.lit(0))).first()[0]
    return int(feeds[0] + arts[0] + arts[1] * name + (feeds[1] + arts[1]) * ROW_OVERHEAD_BYTES)


def fact_headers(headers: DataFrame, cutoff: str = CUTOFF, legacy: bool = False) -> DataFrame:
    """Prepared headers whose numbers are as the facts show them."""
    key = _key(legacy)
    return prepare_headers(headers, cutoff, legacy).withColumns(
        {
            "NUMMER": key(F.col("NUMMER"), CUSTOMER_WIDTH),
            "AUFTRAG_NR": key(F.col("AUFTRAG_NR"), ORDER_WIDTH),
        }
    )


def fact_lines(lines: DataFrame, articles: DataFrame, product_groups: DataFrame, feed_lines: DataFrame,
               legacy: bool = False) -> DataFrame:
    """Cleaned lines with thumbnail and product group."""
    dim = product_dimension(feed_lines, articles, product_groups, legacy)
    if not legacy:
        dim = broadcast_within(dim, dimension_byte_bound(feed_lines, articles, product_groups))
    enriched = with_products(clean_lines(lines, legacy), dim, legacy)
    if legacy:
        enriched = enriched.withColumn("Thumbnail", F.coalesce(F.col("Thumbnail"), F.lit("nan")))
    return enriched


def joined_fact_rows(headers: DataFrame, lines: DataFrame, articles: DataFrame, product_groups: DataFrame,
                     feed_lines: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row in fact columns per matching header and line, repeats included."""
    enriched = fact_lines(lines, articles, product_groups, feed_lines)
    return join_headers_lines(fact_headers(headers, cutoff), enriched).select(*FACT_COLUMNS)


def distinct_facts(headers: DataFrame, lines: DataFrame, legacy: bool = False) -> DataFrame:
    """The distinct facts of ``fact_headers`` and ``fact_lines``; other columns of the headers follow.

    In legacy mode all headers and lines of a land without a number match each
    other. Such lines are dealt into slices, each with a copy of such headers, so that many tasks pair them.
    """
    heads = headers.drop("rec_no").withColumnRenamed("RECH_NR", "RECHNUNG")
    items = lines.select("land", *[c for c in FACT_COLUMNS if c in lines.columns and c != "land"])
    # Both are dealt by the columns of the join, which then needs no other shuffle.
    if legacy:
        on = ["land", "RECHNUNG", "_slice"]
        unnumbered = F.col("RECHNUNG") == legacy_norm(F.lit(None).cast("string"), INVOICE_WIDTH)
        one, every = F.array(F.lit(0)), F.array(*[F.lit(i) for i in range(SLICES)])
        items = items.withColumn("_slice", F.when(unnumbered, F.pmod(F.hash(*items.columns), F.lit(SLICES))).otherwise(0))
        heads = heads.distinct().withColumn("_slice", F.explode(F.when(unnumbered, every).otherwise(one)))
        # A fixed number of tasks, and no broadcast: slices are small, but their pairs are many.
        heads = heads.hint("merge")
        items = items.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), *on)
    else:
        on = ["land", "RECHNUNG"]
        items, heads = (side.where(F.col("RECHNUNG").isNotNull()).repartition(*on) for side in (items, heads))
        heads = heads.distinct()
    facts = items.distinct().join(heads, on)
    return facts.select(*FACT_COLUMNS, *[c for c in heads.columns if c not in (*FACT_COLUMNS, "_slice")])


def build_invoice_facts(headers: DataFrame, lines: DataFrame, articles: DataFrame, product_groups: DataFrame,
                        feed_lines: DataFrame, cutoff: str = CUTOFF, legacy: bool = False) -> DataFrame:
    """The distinct enriched invoice lines of all lands (26 columns)."""
    return distinct_facts(fact_headers(headers, cutoff, legacy),
                          fact_lines(lines, articles, product_groups, feed_lines, legacy), legacy)


# --------------------------------------------------------------------------
# Jobs over the stored tables
# --------------------------------------------------------------------------

def fact_inputs(spark: SparkSession, data_dir: str):
    """The tables of the fact job, in the order of ``build_invoice_facts``."""
    return tuple(read_table(spark, data_dir, t) for t in
                 ("invoice_headers", "invoice_lines", "articles", "product_groups", "feed_lines"))


def prepared_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean headers: orders from 2023-01-01 on, ISO date, padded numbers."""
    return prepare_headers(read_table(spark, data_dir, "invoice_headers"))


def thumbnail_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One thumbnail per article from the two shop feeds, the first feed winning."""
    return thumbnail_dim(read_table(spark, data_dir, "feed_lines"))


def prepared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with their thumbnail; one row per input line."""
    feeds = read_table(spark, data_dir, "feed_lines")
    return prepare_lines(read_table(spark, data_dir, "invoice_lines"), thumbnail_dim(feeds))


def product_group_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook's first sheet as typed: row_no, WG_CODE, WG_NAME."""
    return read_first_sheet(read_table(spark, data_dir, "product_groups"))


def article_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product group code and name per trimmed article number."""
    return article_dim(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "product_groups"))


def header_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared lines matched to prepared headers within each land."""
    headers, lines, _, _, feeds = fact_inputs(spark, data_dir)
    return join_headers_lines(prepare_headers(headers), prepare_lines(lines, thumbnail_dim(feeds)))


def invoice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project's main output: distinct enriched invoice lines since 2023."""
    return build_invoice_facts(*fact_inputs(spark, data_dir))


def invoice_facts_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table as the old job computed it, accidents included."""
    return build_invoice_facts(*fact_inputs(spark, data_dir), legacy=True)


LANDS = ["F01", "F02", "F03", "F04"]


def stage_counts(headers: DataFrame, lines: DataFrame, articles: DataFrame, product_groups: DataFrame,
                 feed_lines: DataFrame, lands=LANDS, cutoff: str = CUTOFF) -> DataFrame:
    """Row counts per land at each stage, lands without rows included.

    Headers and lines are joined once: the joined rows are counted per distinct
    fact, which gives both the joined rows and the facts.
    """
    rows = F.count(F.lit(1))
    distinct = joined_fact_rows(headers, lines, articles, product_groups, feed_lines, cutoff).groupBy(
        *FACT_COLUMNS).agg(rows.alias("_repeats"))
    stages = [
        headers.groupBy("land").agg(
            rows.alias("headers_in"), F.count(valid_order_date(F.col("AUF_ANLAGE"), cutoff)).alias("headers_kept")),
        lines.groupBy("land").agg(rows.alias("lines_in")),
        distinct.groupBy("land").agg(F.sum("_repeats").alias("joined"), rows.alias("facts")),
    ]
    out = headers.sparkSession.createDataFrame([(land,) for land in lands], "land string")
    for stage in stages:
        out = out.join(stage, "land", "left")
    return out.select("land", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("headers_in", "headers_kept", "lines_in", "joined", "facts")])


def invoice_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per land for headers in and kept, lines, joined rows and facts."""
    return stage_counts(*fact_inputs(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the stored tables registered as views)
# --------------------------------------------------------------------------

def _norm_sql(x: str, w: int, legacy: bool = False) -> str:
    if legacy:
        s = f"replace(coalesce({x}, 'nan'), '.0', '')"
    else:
        s = f"regexp_replace({x}, '\\.0+$', '')"
    return (f"(CASE WHEN length({s}) >= {w} THEN {s} WHEN {s} LIKE '-%' "
            f"THEN '-' || lpad(substr({s}, 2), {w - 1}, '0') ELSE lpad({s}, {w}, '0') END)")


def _trim_sql(x: str) -> str:
    return f"trim({x}, {WHITESPACE_SQL})"


def _date_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({x}, '%Y/%m/%d') AS DATE) END)")


def _code_sql(x: str, legacy: bool = False) -> str:
    if legacy:
        return f"replace(coalesce({x}, 'nan'), '.0', '')"
    s = f"regexp_replace({_trim_sql(x)}, '\\.0+$', '')"
    return (f"nullif(CASE WHEN regexp_full_match({s}, '[0-9]+') "
            f"THEN regexp_replace({s}, '^0+([0-9])', '\\1') ELSE {s} END, '')")


def _ctes(legacy: bool = False) -> str:
    art_key = "t.ART_NR IS NOT DISTINCT FROM l.ART_NR" if legacy else "t.ART_NR = l.ART_NR"
    thumb_keep = "ART_NR IS NULL OR ART_NR <> ''" if legacy else "ART_NR IS NOT NULL AND ART_NR <> ''"
    if legacy:
        art_dim = f"""
art_cand AS (
  SELECT a.NUMMER, a.WG, g.WG_NAME, a.rec_no, g.row_no
  FROM (SELECT rec_no, NUMMER, {_code_sql('WARENGR', True)} AS WG FROM articles) a
  LEFT JOIN (SELECT row_no, WG_NAME, {_code_sql('WG_CODE', True)} AS code FROM product_groups
             WHERE sheet = '{FIRST_SHEET}') g ON a.WG = g.code
  WHERE a.NUMMER IS NOT NULL),
art_dim AS (
  SELECT {_trim_sql('NUMMER')} AS ART_NR, WG, WG_NAME FROM (
    SELECT *, row_number() OVER (PARTITION BY NUMMER ORDER BY rec_no, row_no NULLS FIRST, WG, WG_NAME) AS rn
    FROM art_cand) WHERE rn = 1 AND {_trim_sql('NUMMER')} <> ''),"""
    else:
        art_dim = f"""
art_cand AS (
  SELECT a.ART_NR, a.WG, g.WG_NAME, a.rec_no, g.row_no
  FROM (SELECT rec_no, {_trim_sql('NUMMER')} AS ART_NR, {_code_sql('WARENGR')} AS WG FROM articles) a
  LEFT JOIN (SELECT row_no, WG_NAME, {_code_sql('WG_CODE')} AS code FROM product_groups
             WHERE sheet = '{FIRST_SHEET}') g ON a.WG = g.code
  WHERE a.ART_NR IS NOT NULL AND a.ART_NR <> ''),
art_dim AS (
  SELECT ART_NR, WG, WG_NAME FROM (
    SELECT *, row_number() OVER (PARTITION BY ART_NR ORDER BY rec_no, row_no NULLS FIRST, WG, WG_NAME) AS rn
    FROM art_cand) WHERE rn = 1),"""
    return f"""
WITH feed_hdr AS (
  SELECT feed, len(string_split(line, chr(9))) AS header_fields,
         list_position(string_split(line, chr(9)), 'ProdIndex') AS p_idx,
         list_position(string_split(line, chr(9)), 'Thumbnail') AS p_thumb
  FROM feed_lines WHERE line_no = 0),
feed_parsed AS (
  SELECT f.feed, f.line_no,
         nullif(string_split(f.line, chr(9))[h.p_idx], '') AS ProdIndex,
         nullif(string_split(f.line, chr(9))[h.p_thumb], '') AS Thumbnail,
         len(string_split(f.line, chr(9))) AS fields, h.header_fields
  FROM feed_lines f JOIN feed_hdr h ON f.feed = h.feed WHERE f.line_no > 0),
thumbs AS (
  SELECT ART_NR, Thumbnail FROM (
    SELECT *, row_number() OVER (PARTITION BY ART_NR ORDER BY feed, line_no) AS rn FROM (
      SELECT {_trim_sql('ProdIndex')} AS ART_NR, Thumbnail, feed, line_no FROM feed_parsed)
    WHERE {thumb_keep}) WHERE rn = 1),
{art_dim}
ph AS (
  SELECT land, rec_no, {_norm_sql('RECH_NR', 12, legacy)} AS RECH_NR, strftime(d, '%Y-%m-%d') AS AUF_ANLAGE,
         VERWEIS, AUFTRAG_NR, HERKUNFT, TYP, DATUM, MEDIACODE,
         {_norm_sql('substr(VERWEIS, 3, 10)', 10, legacy)} AS NUMMER
  FROM (SELECT *, {_date_sql('AUF_ANLAGE')} AS d FROM invoice_headers)
  WHERE d >= DATE '{CUTOFF}' AND d <= DATE '{LAST_DATE}'),
pl AS (
  SELECT l.land, l.rec_no, l.RECHNUNG, l.ART_NR, l.MENGE, l.PREIS, l.PROJEKT, l.GROESSE, l.FARBE, l.MWST,
         l.EK, l.BEZEICHNG, l.RETOUREGRD, l.RETOUREART, l.RECH_ART, l.RABATT, t.Thumbnail
  FROM (SELECT land, rec_no, {_norm_sql('RECHNUNG', 12, legacy)} AS RECHNUNG, {_trim_sql('ART_NR')} AS ART_NR,
               CASE WHEN PREIS < 0 THEN -MENGE ELSE MENGE END AS MENGE, PREIS, PROJEKT, GROESSE, FARBE,
               MWST, EK, BEZEICHNG, RETOUREGRD, RETOUREART, RECH_ART, RABATT FROM invoice_lines) l
  LEFT JOIN thumbs t ON {art_key}),
hl AS (
  SELECT pl.land, ph.rec_no AS rec_no_x, ph.RECH_NR, ph.AUF_ANLAGE, ph.VERWEIS, ph.AUFTRAG_NR, ph.HERKUNFT,
         ph.TYP, ph.DATUM, ph.MEDIACODE, ph.NUMMER, pl.rec_no AS rec_no_y, pl.RECHNUNG, pl.ART_NR, pl.MENGE,
         pl.PREIS, pl.PROJEKT, pl.GROESSE, pl.FARBE, pl.MWST, pl.EK, pl.BEZEICHNG, pl.RETOUREGRD,
         pl.RETOUREART, pl.RECH_ART, pl.RABATT, pl.Thumbnail
  FROM ph JOIN pl ON ph.land = pl.land AND ph.RECH_NR = pl.RECHNUNG),
facts AS (
  SELECT DISTINCT hl.VERWEIS, {_norm_sql('hl.AUFTRAG_NR', 9, legacy)} AS AUFTRAG_NR, hl.HERKUNFT, hl.TYP,
         hl.DATUM, hl.MEDIACODE, {_norm_sql('hl.NUMMER', 10, legacy)} AS NUMMER, hl.AUF_ANLAGE, hl.RECHNUNG,
         hl.PROJEKT, hl.ART_NR, hl.GROESSE, hl.FARBE, hl.MENGE, hl.PREIS, hl.MWST, a.WG, a.WG_NAME, hl.EK,
         hl.BEZEICHNG, hl.RETOUREGRD, hl.RETOUREART, hl.RECH_ART, hl.RABATT,
         {"coalesce(hl.Thumbnail, 'nan')" if legacy else "hl.Thumbnail"} AS Thumbnail, hl.land
  FROM hl LEFT JOIN art_dim a ON hl.ART_NR = a.ART_NR)
"""


INVOICE_CTES_SQL = _ctes()
LEGACY_INVOICE_CTES_SQL = _ctes(legacy=True)

PREPARED_HEADERS_SQL = INVOICE_CTES_SQL + "SELECT * FROM ph"
THUMBNAIL_DIMENSION_SQL = INVOICE_CTES_SQL + "SELECT * FROM thumbs"
PREPARED_LINES_SQL = INVOICE_CTES_SQL + "SELECT * FROM pl"
ARTICLE_DIMENSION_SQL = INVOICE_CTES_SQL + "SELECT * FROM art_dim"
HEADER_LINE_JOIN_SQL = INVOICE_CTES_SQL + "SELECT * FROM hl"
INVOICE_FACTS_SQL = INVOICE_CTES_SQL + "SELECT * FROM facts"
INVOICE_FACTS_LEGACY_SQL = LEGACY_INVOICE_CTES_SQL + "SELECT * FROM facts"
PRODUCT_GROUP_SHEET_SQL = f"SELECT row_no, WG_CODE, WG_NAME FROM product_groups WHERE sheet = '{FIRST_SHEET}'"
INVOICE_STAGE_COUNTS_SQL = INVOICE_CTES_SQL + """,
lands AS (SELECT unnest(['F01', 'F02', 'F03', 'F04']) AS land)
SELECT lands.land,
  (SELECT count(*) FROM invoice_headers x WHERE x.land = lands.land) AS headers_in,
  (SELECT count(*) FROM ph x WHERE x.land = lands.land) AS headers_kept,
  (SELECT count(*) FROM invoice_lines x WHERE x.land = lands.land) AS lines_in,
  (SELECT count(*) FROM hl x WHERE x.land = lands.land) AS joined,
  (SELECT count(*) FROM facts x WHERE x.land = lands.land) AS facts
FROM lands"""
