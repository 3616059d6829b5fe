"""Click-model jobs: train, score, evaluate day by day and rank slots.

Training state lives in a state folder (under the session's checkpoint
root): after every trained day the changed embeddings and the dense weights
are written there, so
a stopped run resumes after the last saved day.  The embedding table is kept
as a base and the changes of single days, so a day writes only the tokens that
it saw; now and then the changes are merged into a new base.
"""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators import embeddings as EM
from ctrkit.operators import encoding as E
from ctrkit.operators import metrics as M
from ctrkit.operators import model as ML
from ctrkit.plans.encoding import feature_spec
from ctrkit.session import checkpoint_root, run_folder
from ctrkit.sources.exports import write_partitions
from ctrkit.sources.tables import read_table

KEYS = ["_rid", "idx_date", "requestid"]


def training_rows(spark: SparkSession, base_dir: str, spec: E.FeatureSpec,
                  folder: str) -> DataFrame:
    """Good labelled lines as (row id, day, request, label, slot tokens).

    Written once to ``folder`` so that row ids and tokens are fixed for all
    rounds and days that read them.
    """
    packed = read_table(spark, base_dir, "packed_samples")
    good = E.good_lines(packed, spec.width, check_label=True)
    rows = good.select("idx_date", "requestid",
                       F.col("is_click").cast("float").alias("label"),
                       E.slot_tokens(spec).alias("tokens"))
    rows = rows.withColumn("_rid", F.monotonically_increasing_id())
    rows.write.mode("overwrite").partitionBy("idx_date").parquet(folder)
    return spark.read.parquet(folder).withColumn("idx_date", F.col("idx_date").cast("string"))


# Layers of changes after which they are merged with the base.
MOST_CHANGES = 8


class Trainer:
    """Day-by-day training with per-day checkpoints."""

    def __init__(self, spark: SparkSession, spec: E.FeatureSpec, table: DataFrame,
                 state_dir: str, cfg: ML.ModelConfig | None = None):
        self.spark, self.spec, self.state = spark, spec, state_dir
        self.cfg = cfg or ML.ModelConfig()
        self.n_slots = len(spec.slots)
        self._initial_table = EM.as_layer(table, self.cfg.dim)
        self.run = uuid.uuid4().hex[:12]  # a resumed run leaves the tables of saved days alone
        self.trained: list[str] = []
        self.reset()
        self.shapes = [w.shape for w in self.dense.weights]
        self._resume()

    def reset(self) -> None:
        """Back to the starting state (stored table, fresh dense weights)."""
        self.dense = ML.DenseState.init(self.n_slots * self.cfg.dim, self.cfg)
        self.paths: list[str] = []  # of the base, once one was merged, and of the changes since

    # ---- the embedding table
    @property
    def layers(self) -> list[DataFrame]:
        written = [self.spark.read.schema(EM.LAYER_SCHEMA).parquet(path) for path in self.paths]
        return written if self.paths and "/base-" in self.paths[0] else [self._initial_table, *written]

    @property
    def table(self) -> DataFrame:
        """The whole current table: token, emb, squares, last_seen."""
        return EM.merged(self.layers)

    def _write(self, table: DataFrame, name: str) -> str:
        path = f"{self.state}/work/{self.run}/{name}"
        table.write.mode("overwrite").parquet(path)
        return path

    # ---- persistence
    def save(self, day: str) -> None:
        """Record a trained day in one row: its dense weights and the layers of its table."""
        self.spark.createDataFrame([(day, self.dense.flat().tobytes(), self.paths)], SAVED_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.state}/dense")
        self.trained.append(day)

    def _resume(self) -> None:
        try:
            saved = self.spark.read.schema(SAVED_SCHEMA).parquet(f"{self.state}/dense")
        except AnalysisException:  # nothing saved yet
            return
        self.trained = sorted(r[0] for r in saved.select("day").distinct().collect())
        if self.trained:
            self.load_day(self.trained[-1])

    def load_day(self, day: str) -> None:
        """Restore the model as it was saved after training ``day``."""
        saved = self.spark.read.schema(SAVED_SCHEMA).parquet(f"{self.state}/dense").where(F.col("day") == day).first()
        self.dense = ML.DenseState(ML.unflatten(np.frombuffer(saved["weights"], np.float32), self.shapes))
        self.paths = list(saved["layers"])

    # ---- training
    def train_day(self, rows: DataFrame, day: str, n: int | None = None) -> None:
        """Train on one day's rows, then save the day."""
        if day in self.trained:
            return
        n = rows.count() if n is None else n
        if n:
            bc = self.broadcast_weights()
            trained = self.spark.read.schema(ML.TRAINED_SCHEMA).parquet(self._write(
                ML.train_shards(rows, n, self.layers, bc, self.cfg), f"trained-{day}"))
            chunks = ML.sum_chunks(trained.where(F.col("blob").isNotNull())).collect()  # as large as the model
            flat = np.concatenate([np.frombuffer(r["blob"], np.float32) for r in sorted(chunks, key=lambda r: r["chunk"])])
            self.dense = ML.DenseState(ML.unflatten(flat, self.shapes))
            when = dt.datetime.strptime(day, "%Y%m%d").date()
            self.paths.append(self._write(ML.averaged_vectors(trained, self.cfg, when), f"changes-{day}"))
            if len(self.paths) > MOST_CHANGES:
                self.paths = [self._write(self.table, f"base-{day}")]
            bc.unpersist()
        self.save(day)

    # ---- applying the model
    def broadcast_weights(self):
        return self.spark.sparkContext.broadcast(self.dense.weights)

    def score(self, rows: DataFrame) -> DataFrame:
        return ML.score_rows(rows, self.layers, self.broadcast_weights(), KEYS, self.cfg)


SAVED_SCHEMA = "day string, weights binary, layers array<string>"


def day_counts(rows: DataFrame) -> dict[str, int]:
    """Rows per day (one entry per day: a calendar-bounded dict)."""
    return {r[0]: r[1] for r in rows.groupBy("idx_date").count().collect()}


def _days(rows: DataFrame) -> list[str]:
    # One row per day: a calendar-bounded list.
    return sorted(r[0] for r in rows.select("idx_date").distinct().collect())


def model_store(spark: SparkSession, base_dir: str, cfg: ML.ModelConfig) -> str:
    """The shared folder of the model trained on these tables with ``cfg``.

    Trained days are checkpointed there, so scoring, evaluation and slot
    ranking reuse the days already trained instead of training them again.
    Day partitions of the inputs are taken as immutable once written.
    """
    import hashlib
    files = sorted(read_table(spark, base_dir, "packed_samples").inputFiles()
                   + read_table(spark, base_dir, "embedding_state").inputFiles())
    key = hashlib.sha1(repr((files, sorted(vars(cfg).items()))).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/click_model/{key}"


def _setup(spark: SparkSession, base_dir: str, job: str, cfg: ML.ModelConfig | None = None):
    cfg = cfg or ML.ModelConfig()
    spec = feature_spec(spark, base_dir)
    store = model_store(spark, base_dir, cfg)
    try:
        rows = spark.read.parquet(f"{store}/rows").withColumn(
            "idx_date", F.col("idx_date").cast("string"))
    except AnalysisException:  # first use of this store
        rows = training_rows(spark, base_dir, spec, f"{store}/rows")
    table = read_table(spark, base_dir, "embedding_state").select("token", "emb", "last_seen")
    trainer = Trainer(spark, spec, table, f"{store}/state", cfg)
    return spec, run_folder(spark, job), rows, trainer


def train_through(trainer: Trainer, rows: DataFrame, days: list[str],
                  counts: dict[str, int] | None = None) -> None:
    """Bring the model to the state after the last of ``days`` (in order).

    Days already saved are not trained again; the model is restored to the
    saved state of the day before the first one still to train.
    """
    if not days:
        return
    todo = [d for d in days if d not in trainer.trained]
    if not todo:
        trainer.load_day(days[-1])
        return
    before = [d for d in trainer.trained if d < todo[0]]
    if before:
        trainer.load_day(max(before))
    elif trainer.trained:
        trainer.reset()
    counts = counts if counts is not None else day_counts(rows)
    for d in todo:
        trainer.train_day(rows.where(F.col("idx_date") == d), d, counts.get(d, 0))


def train_click_model(spark: SparkSession, base_dir: str, holdout: str | None = None,
                      cfg: ML.ModelConfig | None = None) -> DataFrame:
    """Train over the days before the held-out day (default: the last day).

    Returns the updated embedding table: one row per token seen in training
    or already in the stored table, with its vector and last-seen day.
    """
    _, _, rows, trainer = _setup(spark, base_dir, "train_click_model", cfg)
    days = _days(rows)
    holdout = holdout or days[-1]
    train_through(trainer, rows, [d for d in days if d < holdout])
    return trainer.table.select("token", "emb", "last_seen")


def score_samples(spark: SparkSession, base_dir: str, holdout: str | None = None,
                  cfg: ML.ModelConfig | None = None, score_days: list[str] | None = None) -> DataFrame:
    """Score the samples of all days, or of ``score_days``, with one trained model.

    The model is trained on the days before ``holdout``, by default the last
    day, so that day's scores are free of lookahead.
    """
    _, _, rows, trainer = _setup(spark, base_dir, "score_samples", cfg)
    days = _days(rows)
    holdout = holdout or days[-1]
    train_through(trainer, rows, [d for d in days if d < holdout])
    wanted = rows if score_days is None else rows.where(F.col("idx_date").isin(score_days))
    return trainer.score(wanted).drop("_rid")


def day_metrics(pred: DataFrame) -> DataFrame:
    """Per day: cnt, real_ctr, prob, pcoc, mae and exact AUC of predictions."""
    cal = M.calibration(pred, ["idx_date"], "label", "prob")
    err = M.mae(pred, ["idx_date"], "label", "prob").drop("cnt")
    auc = M.auc_exact(pred, ["idx_date"], "label", "prob").select("idx_date", "auc")
    return (cal.join(err, "idx_date").join(auc, "idx_date")
            .select(F.col("idx_date").alias("day"), "cnt", "real_ctr", "prob", "pcoc", "mae",
                    "auc"))


def evaluate_next_day(spark: SparkSession, base_dir: str, cfg: ML.ModelConfig | None = None,
                      out: str | None = None) -> DataFrame:
    """Score each day with the model trained through the day before it.

    Predictions and metrics go to day-partitioned tables under ``out``, by
    default a new folder.  A run replaces the days that it scores and leaves
    all others.  Returns the whole metrics history, one row per day.
    """
    _, root, rows, trainer = _setup(spark, base_dir, "evaluate_next_day", cfg)
    days = _days(rows)
    root = out or root
    preds_path, history_path = f"{root}/predictions", f"{root}/metrics_history"
    counts = day_counts(rows)
    for prev, day in zip(days, days[1:]):
        train_through(trainer, rows, [prev], counts)
        write_partitions(trainer.score(rows.where(F.col("idx_date") == day)).drop("_rid"), preds_path, "idx_date")
    if len(days) > 1:  # the metrics of all scored days in one job
        written = spark.read.parquet(preds_path).withColumn("idx_date", F.col("idx_date").cast("string"))
        write_partitions(day_metrics(written.where(F.col("idx_date").isin(days[1:]))), history_path, "day")
    history = spark.read.schema(HISTORY_SCHEMA)
    try:
        return history.parquet(history_path).select(*HISTORY_COLUMNS)
    except AnalysisException:  # no day was ever scored
        return spark.createDataFrame([], HISTORY_SCHEMA)


HISTORY_SCHEMA = "day string, cnt bigint, real_ctr double, prob double, pcoc double, mae double, auc double"
HISTORY_COLUMNS = [field.split()[0] for field in HISTORY_SCHEMA.split(", ")]


def slot_ablation(spark: SparkSession, base_dir: str, holdout: str | None = None,
                  cfg: ML.ModelConfig | None = None) -> DataFrame:
    """Metrics of the trained model on the held-out day with each slot zeroed.

    Slot 0 is the baseline; ``auc_drop`` is the baseline AUC minus the
    slot's.  AUC is computed from fixed threshold histograms.
    """
    spec, _, rows, trainer = _setup(spark, base_dir, "slot_ablation", cfg)
    days = _days(rows)
    holdout = holdout or days[-1]
    train_through(trainer, rows, [d for d in days if d < holdout])
    out = ML.masked_scores(rows.where(F.col("idx_date") == holdout), trainer.layers, trainer.broadcast_weights(),
                           trainer.n_slots, trainer.cfg)
    hist = (out.where(F.col("label") >= 0)
            .groupBy("slot", "bin").agg(
                F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("pos"),
                F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("neg"))
            .withColumn("score", F.col("bin") / float(M.EVAL_THRESHOLDS)))
    auc = M.auc_from_histogram(hist.select("slot", "score", "pos", "neg"), ["slot"],
                               bins=M.EVAL_THRESHOLDS).select("slot", "auc")
    sums = (out.where(F.col("label") < 0).groupBy("slot")
            .agg(F.sum("rows").alias("cnt"), F.sum("y_sum").alias("y"),
                 F.sum("p_sum").alias("p"), F.sum("abs_sum").alias("a")))
    names = spark.createDataFrame([(0, None)] + [(i + 1, f.name) for i, f in enumerate(spec.slots)],
                                  "slot int, feature string")
    res = (sums.join(auc, "slot", "left").join(names, "slot", "left")
           .select("slot", "feature", "cnt",
                   (F.col("y") / F.col("cnt")).alias("real_ctr"),
                   (F.col("p") / F.col("cnt")).alias("prob"),
                   ((F.col("p") / F.col("cnt")) / (F.col("y") / F.col("cnt") + M.PCOC_EPS))
                   .alias("pcoc"),
                   (F.col("a") / F.col("cnt")).alias("mae"), "auc"))
    return _with_drop(res)


def _with_drop(res: DataFrame) -> DataFrame:
    """Add ``auc_drop`` = baseline AUC - slot AUC (baseline is slot 0).

    The table has one row per slot, so a window over all of it is small.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(F.lit(0))
    base = F.max(F.when(F.col("slot") == 0, F.col("auc"))).over(w)
    return res.withColumn("auc_drop", base - F.col("auc"))
