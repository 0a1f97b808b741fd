"""Device views: linking identifiers into devices and inferring missing types."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.defaults import MESSAGE_KEY, TYPE_KEY
from sluice.operators import conform as C
from sluice.operators.linking import components
from sluice.plans.silver import records
from sluice.sources.tables import event_schemas

# Record fields that identify a device, besides the message key.
DEVICE_FIELDS = ["androidID", "imei", "uuid", "mac"]


def identifier_sets(recs: DataFrame) -> DataFrame:
    """Per record, its device identifiers as ``kind:value`` texts."""

    def usable(v):
        return F.when(v.isNotNull() & ~v.isin("", "null") & ~v.rlike(r"\A0+\z"), v)

    ids = [F.concat(F.lit("key:"), usable(F.col("msg_key")))]
    ids += [F.concat(F.lit(f"{f}:"), usable(F.try_element_at("fields", F.lit(f)))) for f in DEVICE_FIELDS]
    arr = F.array_distinct(F.filter(F.array(*ids), lambda x: x.isNotNull()))
    return recs.select(arr.alias("ids")).where(F.size("ids") > 0)


def device_id_linking(spark: SparkSession, root: str) -> DataFrame:
    """Every identifier with its device cluster (least identifier) and cluster size."""
    labels = components(identifier_sets(records(spark, root)))
    sizes = labels.groupBy(F.col("label").alias("_c")).agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, labels["label"] == sizes["_c"])
    return out.select(F.col("node").alias("identifier"), F.col("label").alias("cluster"), "cluster_size")


def key_features(recs: DataFrame, type_key: str = TYPE_KEY) -> DataFrame:
    """The record's field names except the type key: the model's input."""
    return recs.withColumn("keys", F.array_remove(F.map_keys("fields"), type_key))


def declared_fields(catalog: DataFrame) -> list[str]:
    """All field names that the catalog declares, in order."""
    return [r.field for r in catalog.select(F.explode("fields").alias("field")).distinct().orderBy("field").collect()]


def type_model(labelled: DataFrame, fields: list[str]):
    """Bernoulli naive Bayes over which of the ``fields`` a record carries.

    Undeclared names say nothing about a type and grow with the log, so they are no features.
    """
    presence = CountVectorizerModel.from_vocabulary(fields, inputCol="keys", outputCol="features").setBinary(True)
    stages = [
        StringIndexer(inputCol="event_type", outputCol="label_idx"),
        presence,
        NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="bernoulli", smoothing=1.0),
    ]
    return Pipeline(stages=stages).fit(labelled)


def predict_types(model, recs: DataFrame) -> DataFrame:
    """Add ``inferred_type`` and ``confidence`` (the top class probability)."""
    indexer = model.stages[0]
    scored = model.transform(recs)
    to_name = IndexToString(inputCol="prediction", outputCol="inferred_type", labels=indexer.labels)
    return to_name.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def labelled_and_unlabelled(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Records whose type matches the catalog exactly, and those that do not."""
    checked = C.lookup_schema(records(spark, root), event_schemas(spark, root))
    feats = key_features(checked)
    known = feats.where(F.col("match_rule") == C.RULE_EQUALS)
    unknown = feats.where(F.col("match_rule") != C.RULE_EQUALS)
    return known, unknown


def infer_event_type(spark: SparkSession, root: str) -> DataFrame:
    """A declared type for every record that lacks, empties or misspells its type.

    The model learns from records whose type matches the catalog exactly.
    """
    known, unknown = labelled_and_unlabelled(spark, root)
    model = type_model(known.select("event_type", "keys"), declared_fields(event_schemas(spark, root)))
    out = predict_types(model, unknown.select(*MESSAGE_KEY, "event_type", "keys").withColumnRenamed("event_type", "raw_do"))
    return out.select(*MESSAGE_KEY, "raw_do", "inferred_type", "confidence")
