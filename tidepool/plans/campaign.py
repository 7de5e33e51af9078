"""Campaign impact jobs over audience posts and stored emotion labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import campaign as C
from tidepool.operators import labels as L
from tidepool.plans.common import audience
from tidepool.sources.storage import store
from tidepool.sources.tables import read_table

START, END = "2025-10-01T00:00:00Z", "2025-11-30T23:59:59Z"
# What the measures read of a post in the window.
WINDOW_COLUMNS = ["post_id", "user_id", "source", "created_at", *C.ENGAGEMENT_MEASURES, "arm", "baseline", "side"]
TAG, CONTROL_BASELINE = "#ひかりチャレンジ", "2025-10-31T00:00:00Z"


class _Inputs:
    """The audience, arms and window posts of one run, built once per job."""

    def __init__(self, spark, root, tag=TAG, control_baseline=CONTROL_BASELINE, start=START, end=END):
        self.spark, self.root = spark, root
        self.audience = audience(spark, root)
        self.arms = C.assign_arms(self.audience, tag, control_baseline)
        self.start, self.end = start, end
        self.window = C.window_posts(self.audience, self.arms, start, end)
        self.panel = C.window_panel(self.window, start, end)

    def stored(self) -> _Inputs:
        """Write the window posts and the panel once, for jobs that take several measures of them."""
        self.window = store(self.window.select(*WINDOW_COLUMNS), "campaign_window")
        self.panel = store(C.window_panel(self.window, self.start, self.end), "campaign_panel")
        return self

    def polarity(self):
        return L.post_polarity(L.explode_labels(read_table(self.spark, self.root, "label_responses")))

    def labelled(self):
        return C.labelled_window_posts(self.window, self.polarity())


def campaign_arm_assignment(spark: SparkSession, root: str, campaign_tag: str = TAG,
                            control_baseline: str = CONTROL_BASELINE) -> DataFrame:
    return C.assign_arms(audience(spark, root), campaign_tag, control_baseline)


def pre_post_panel(spark: SparkSession, root: str) -> DataFrame:
    return _Inputs(spark, root).panel


def arm_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.arm_summary(store(_Inputs(spark, root).panel, "campaign_panel"))


def stratified_effect(spark: SparkSession, root: str) -> DataFrame:
    return C.stratified_effect(_Inputs(spark, root).panel)


def loyalty_tier_effect(spark: SparkSession, root: str) -> DataFrame:
    return C.loyalty_tier_effect(store(_Inputs(spark, root).panel, "campaign_panel"))


def pre_post_engagement(spark: SparkSession, root: str) -> DataFrame:
    x = _Inputs(spark, root).stored()
    return C.pre_post_engagement(x.window, x.panel)


def posting_continuity(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    x = _Inputs(spark, root)
    return C.posting_continuity(x.audience, x.arms, days)


def welch_rate_test(spark: SparkSession, root: str) -> DataFrame:
    return C.welch_test(_Inputs(spark, root).panel.where("both_sides"), ["rate_change", "ratio"])


def label_chi_square(spark: SparkSession, root: str) -> DataFrame:
    x = _Inputs(spark, root)
    return C.chi_square_2x2(x.labelled().where(F.col("side") == "after"))


def label_rate_shift(spark: SparkSession, root: str) -> DataFrame:
    return C.label_rate_shift(_Inputs(spark, root).labelled())


def _likes_change(x: _Inputs) -> DataFrame:
    users = x.panel.where("both_sides").select("user_id")
    um = C.user_side_means(x.window, users, ["likes"])
    per = um.groupBy("user_id", "arm").agg(
        (F.max(F.when(F.col("side") == "after", F.col("likes")))
         - F.max(F.when(F.col("side") == "before", F.col("likes")))).alias("likes_change"))
    return C.welch_test(per, ["likes_change"])


def impact_scorecard(spark: SparkSession, root: str) -> DataFrame:
    x = _Inputs(spark, root).stored()
    labelled = store(x.labelled(), "labelled_window")
    return C.impact_scorecard(
        x.panel, C.pre_post_engagement(x.window, x.panel), C.label_rate_shift(labelled),
        C.welch_test(x.panel.where("both_sides"), ["rate_change", "ratio"]), _likes_change(x),
        C.chi_square_2x2(labelled.where(F.col("side") == "after")))


def balanced_control_sample(spark: SparkSession, root: str, cap: int = 10, seed: int = 7) -> DataFrame:
    return C.balanced_control_sample(_Inputs(spark, root).window, cap, seed)


def campaign_daily_effect(spark: SparkSession, root: str) -> DataFrame:
    """Treatment minus control posting rate per day after baseline: how long the campaign's effect lasts."""
    x = _Inputs(spark, root).stored()
    return C.daily_effect(x.window, x.panel, x.window.select("user_id", "arm", "baseline").distinct())


def arm_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How the emotions in posts are spread per arm, before and after baseline."""
    labels = L.explode_labels(read_table(spark, root, "label_responses")).select(
        "post_id", L.canonical_label().alias("label"), "strength")
    return C.arm_label_distribution(store(_Inputs(spark, root).window.select("post_id", "arm", "side"), "campaign_window"),
                                    labels, [*L.CANDIDATES, L.OTHER])
