"""Retrieval corpus jobs over the model graph's metadata tables
(``manifest_nodes`` and ``node_columns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import corpus as K
from riverbed.operators.batches import publish, published, read_published
from riverbed.session import warehouse_dir
from riverbed.sources.tables import read_table


def _nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "manifest_nodes")


def _columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "node_columns")


def corpus_neighbour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct neighbours of every model, with counts."""
    return K.neighbour_profile(_nodes(spark, source_dir))


def corpus_column_overlay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared and observed column metadata merged per node and column."""
    return K.overlay_columns(_columns(spark, source_dir))


def corpus_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One Markdown document per model."""
    docs = K.render_documents(_nodes(spark, source_dir), _columns(spark, source_dir))
    return docs.select("unique_id", "domain", "document")


def model_build_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order in which the models can be rebuilt."""
    return K.build_stages(_nodes(spark, source_dir))


def build_corpus(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Write the corpus table (index fields, document text and attributes) and
    the report of colliding document ids instead of letting them overwrite
    each other. Returns both folders."""
    base = f"{warehouse_dir(spark, source_dir)}/corpus"
    index = K.index_documents(K.render_documents(_nodes(spark, source_dir), _columns(spark, source_dir)))
    index.write.mode("overwrite").parquet(f"{base}/documents")
    written = spark.read.parquet(f"{base}/documents")
    K.doc_id_collisions(written).write.mode("overwrite").parquet(f"{base}/doc_id_collisions")
    return f"{base}/documents", f"{base}/doc_id_collisions"


INDEX_COLUMNS = ["unique_id", "doc_id", "file_name", "domain", "schema", "name", "tags", "tag_count",
                 "upstream_model_count", "upstream_source_count", "downstream_model_count",
                 "associated_test_count", "checksum"]


def corpus_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index entry per model document (the corpus table is written alongside)."""
    documents, _ = build_corpus(spark, source_dir)
    return spark.read.parquet(documents).select(*INDEX_COLUMNS)


def corpus_doc_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model documents whose slug ids collide."""
    nodes = _nodes(spark, source_dir).filter(F.col("resource_type") == "model")
    docs = nodes.select("unique_id", "schema", "name", "tags", F.lit("").alias("domain"),
                        *[F.lit(0).alias(c) for c in ("upstream_model_count", "upstream_source_count",
                                                      "downstream_model_count", "associated_test_count")],
                        F.lit("").alias("document"))
    return K.doc_id_collisions(K.index_documents(docs))


def corpus_lineage_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transitive upstream models of every model with the shortest hop count."""
    return K.lineage_closure(_nodes(spark, source_dir))


DOCUMENTS = "unique_id string, domain string, document string, version long"


def current_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that ``corpus_refresh`` keeps, each as last rendered."""
    stored = read_published(spark, f"{warehouse_dir(spark, source_dir)}/corpus/refreshed", "documents", DOCUMENTS)
    return stored.groupBy("unique_id").agg(F.max_by(F.struct("domain", "document"), "version").alias("d")).select("unique_id", "d.*")


def corpus_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the catalog runs that no earlier call has applied: render anew the documents that
    show a changed column, and no others. Returns the changed nodes of every document and run.

    Runs are applied in order of their ids, so a run that comes late needs a new store."""
    nodes, columns, catalog = _nodes(spark, source_dir), _columns(spark, source_dir), read_table(spark, source_dir, "catalog_columns")
    store = f"{warehouse_dir(spark, source_dir)}/corpus/refreshed"
    changes = K.column_changes(columns, catalog).join(K.shown_nodes(nodes), "node_id").groupBy("catalog_id", "unique_id").agg(
        F.array_sort(F.collect_set("node_id")).alias("changed_nodes"))
    put = lambda docs, version, runs: publish(spark, store, {"documents": docs.select("unique_id", "domain", "document", F.lit(version).cast("long").alias("version")), "runs": runs})
    if not published(spark, store):
        put(K.render_documents(nodes, columns), -1, catalog.select("catalog_id").limit(0))
    applied = read_published(spark, store, "runs", "catalog_id long")
    new = catalog.select("catalog_id").distinct().join(applied, "catalog_id", "left_anti")
    last = new.agg(F.max("catalog_id")).first()[0]
    if last is not None:
        stale = changes.join(new, "catalog_id", "left_semi").select("unique_id").distinct()
        put(K.render_documents(nodes, K.current_columns(columns, catalog), stale), last, new)
    return changes


# ---------------------------------------------------------------- reference SQL (DuckDB)

CORPUS_REFRESH_SQL = """
WITH sets AS (
  SELECT node_id, catalog_id, list_sort(list(DISTINCT {'n': column_name, 't': coalesce('=' || type, ''), 'd': coalesce('=' || description, '')})) AS entries
  FROM (SELECT node_id, catalog_id, column_name, type, description FROM catalog_columns
        UNION ALL SELECT node_id, -1, column_name, type, description FROM node_columns WHERE origin = 'observed') GROUP BY 1, 2),
changes AS (SELECT *, lag(entries) OVER (PARTITION BY node_id ORDER BY catalog_id) AS earlier FROM sets),
shown AS (SELECT unique_id, unique_id AS node_id FROM manifest_nodes WHERE resource_type = 'model'
          UNION SELECT unique_id, dep FROM (SELECT unique_id, unnest(depends_on) AS dep FROM manifest_nodes WHERE resource_type = 'model')
          WHERE starts_with(dep, 'source.') AND dep IN (SELECT unique_id FROM manifest_nodes))
SELECT catalog_id, unique_id, list_sort(list(DISTINCT node_id)) AS changed_nodes
FROM changes JOIN shown USING (node_id) WHERE catalog_id >= 0 AND entries IS DISTINCT FROM earlier GROUP BY ALL"""

NEIGHBOUR_PROFILE_SQL = """
WITH models AS (SELECT * FROM manifest_nodes WHERE resource_type = 'model'),
child AS (SELECT dep AS unique_id, list_sort(list(unique_id)) AS downstream_models
          FROM (SELECT DISTINCT unique_id, unnest(depends_on) AS dep FROM models) GROUP BY dep),
tst AS (SELECT dep AS unique_id, list_sort(list(unique_id)) AS associated_tests
        FROM (SELECT unique_id, unnest(depends_on) AS dep FROM manifest_nodes WHERE resource_type = 'test')
        GROUP BY dep),
p AS (
  SELECT m.unique_id,
         list_sort(list_filter(m.depends_on, lambda x: starts_with(x, 'model.'))) AS upstream_models,
         list_sort(list_filter(m.depends_on, lambda x: starts_with(x, 'source.'))) AS upstream_sources,
         coalesce(c.downstream_models, []) AS downstream_models,
         coalesce(t.associated_tests, []) AS associated_tests
  FROM models m LEFT JOIN child c ON m.unique_id = c.unique_id LEFT JOIN tst t ON m.unique_id = t.unique_id)
SELECT *, CAST(len(upstream_models) AS INTEGER) AS upstream_model_count,
       CAST(len(upstream_sources) AS INTEGER) AS upstream_source_count,
       CAST(len(downstream_models) AS INTEGER) AS downstream_model_count,
       CAST(len(associated_tests) AS INTEGER) AS associated_test_count
FROM p"""

COLUMN_OVERLAY_SQL = """
SELECT node_id, column_name,
       coalesce(max(description) FILTER (WHERE origin = 'observed'),
                max(description) FILTER (WHERE origin = 'declared')) AS description,
       coalesce(max(data_type) FILTER (WHERE origin = 'observed'),
                max(data_type) FILTER (WHERE origin = 'declared')) AS data_type,
       coalesce(max(type) FILTER (WHERE origin = 'observed'), max(type) FILTER (WHERE origin = 'declared')) AS type,
       bool_or(origin = 'declared') AS declared, bool_or(origin = 'observed') AS observed
FROM node_columns GROUP BY node_id, column_name"""

_SLUG = """CASE WHEN s = '' THEN 'unknown' ELSE s END FROM (SELECT regexp_replace(regexp_replace(
  lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')), '[^a-zA-Z0-9_-]+', '-', 'g'), '^-+|-+$', '', 'g') AS s)"""

DOC_ID_COLLISIONS_SQL = f"""
WITH ids AS (
  SELECT unique_id, (SELECT {_SLUG.format(x="'model_' || coalesce(schema, '') || '_' || coalesce(name, '')")}) AS doc_id
  FROM manifest_nodes WHERE resource_type = 'model')
SELECT doc_id, count(*) AS models, list_sort(list(unique_id)) AS unique_ids
FROM ids GROUP BY doc_id HAVING count(*) >= 2"""

LINEAGE_CLOSURE_SQL = """
WITH RECURSIVE e(child, parent) AS (
  SELECT DISTINCT unique_id, dep FROM (
    SELECT unique_id, unnest(depends_on) AS dep FROM manifest_nodes WHERE resource_type = 'model')
  WHERE starts_with(dep, 'model.')),
r(unique_id, ancestor_id, depth) USING KEY (unique_id, ancestor_id) AS (
  SELECT child, parent, 1 FROM e
  UNION
  SELECT r.unique_id, e.parent, r.depth + 1 FROM r JOIN e ON r.ancestor_id = e.child
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r rr WHERE rr.unique_id = r.unique_id AND rr.ancestor_id = e.parent))
SELECT unique_id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM r"""

BUILD_STAGES_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT r.unique_id AS child, m.unique_id AS parent
  FROM (SELECT unique_id, unnest(depends_on) AS dep FROM manifest_nodes WHERE resource_type = 'model') r
  JOIN manifest_nodes m ON m.unique_id = r.dep AND m.resource_type = 'model'),
above(model, ancestor) AS (
  SELECT child, parent FROM e
  UNION SELECT above.model, e.parent FROM above JOIN e ON e.child = above.ancestor),
cyclic AS (SELECT model FROM above WHERE model = ancestor),
unordered AS (SELECT model FROM cyclic UNION SELECT model FROM above WHERE ancestor IN (FROM cyclic)),
chains(model, length) AS (
  SELECT unique_id, 0 FROM manifest_nodes WHERE resource_type = 'model' AND unique_id NOT IN (FROM unordered)
  UNION SELECT e.child, length + 1 FROM chains JOIN e ON e.parent = chains.model WHERE e.child NOT IN (FROM unordered))
SELECT unique_id, CAST(max(length) AS INTEGER) AS stage
FROM manifest_nodes LEFT JOIN chains ON model = unique_id WHERE resource_type = 'model' GROUP BY unique_id"""
