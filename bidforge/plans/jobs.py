"""Runnable jobs: one function per published table, each taking ``(spark, root)``.

``root`` is the folder holding the raw sources as ``<name>.parquet``.  Jobs
that write (exports, snapshots, bundles, stream state) write below the
session's checkpoint folder and return what they read back.  Jobs that need
an input beyond the sources (a project, an id, a text to search) take it from
the data when it is not given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidforge.operators import attributes as A
from bidforge.operators import audit as U
from bidforge.operators import backtest as BT
from bidforge.operators import bidding as B
from bidforge.operators import drawings as D
from bidforge.operators import enrich as N
from bidforge.operators import entities as E
from bidforge.operators import evaluation as V
from bidforge.operators import metrics as M
from bidforge.operators import model_choice as MC
from bidforge.operators import models as ML
from bidforge.operators import pairs as P
from bidforge.operators import part_prices as PP
from bidforge.operators import prices as PR
from bidforge.operators import ranking as R
from bidforge.operators import record as RC
from bidforge.operators import search_index as SI
from bidforge.plans import pipeline as PL
from bidforge.plans.marketplace import Marketplace
from bidforge.plans.workspace import materialize, work_dir
from bidforge.sources import exports as X
from bidforge.sources.schemas import PURCHASE_ORDERS
from bidforge.streaming import arrivals as AR
from bidforge.streaming import attributes as S

AUDIT_TABLES = ("posts", "postmeta", "usermeta", "manufacturer_profiles", "project_sheets", "part_specs", "quote_sheets")


def _mp(spark: SparkSession, root: str) -> Marketplace:
    return Marketplace(spark, root)


# Entities ------------------------------------------------------------------

def current_attributes(spark, root):
    """Latest visible value of every (post, key) attribute, its write id and how many writes it had."""
    return _mp(spark, root).current_attributes.select("post_id", "meta_key", "meta_value", "meta_id", "n_versions")


def quote_table(spark, root):
    """Typed quotes: project and agency ids, parsed bid and chosen-bid lists; test agencies removed."""
    return _mp(spark, root).quotes


def bid_table(spark, root):
    """Typed bids: manufacturer, project, currency, won flag of the first line and calendar columns."""
    return _mp(spark, root).bids


def part_table(spark, root):
    """Typed parts with -1 for a missing price or quantity, 'None' for a missing certificate, and a price bucket."""
    return _mp(spark, root).parts


def agency_table(spark, root):
    """Typed agencies: country and currency as text ('' when missing) and the engineer ids."""
    return _mp(spark, root).agencies


def clean_manufacturers(spark, root):
    """Manufacturer export without test accounts, unanswered capability flags 0 and missing notes ''."""
    return _mp(spark, root).manufacturers


def clean_part_specs(spark, root):
    """Part export with integer quantities and one indicator row per machining-process value."""
    return E.clean_part_specs(_mp(spark, root).src.part_specs)


def id_links(spark, root):
    """Every id named by an id-list attribute, as (post, key, position, id) link rows."""
    return E.id_links(_mp(spark, root).src.postmeta)


def user_entity_links(spark, root):
    """Each user's manufacturer and agency posts, with the manufacturer's vendor status."""
    return E.user_entity_links(_mp(spark, root).src.usermeta)


def vendor_status(spark, root):
    """Best vendor status per manufacturer among its users, and how many users it has."""
    return _mp(spark, root).vendor_status


# Enrichment ----------------------------------------------------------------

def enrich_quotes(spark, root):
    """Each quote's competing and winning manufacturers, candidate count and whether a bid was chosen."""
    return _mp(spark, root).quotes_enriched


def participation_counts(spark, root):
    """How often each manufacturer appears among quotes' competitors, repeats included."""
    return _mp(spark, root).participation


def enrich_manufacturers(spark, root):
    """Manufacturer profile with participation, post name and creation date, calendar parts and vendor status."""
    return _mp(spark, root).manufacturers_enriched


def project_part_totals(spark, root):
    """Per project: listed parts and their total quantity, each also binned."""
    src = _mp(spark, root).src
    return N.project_part_totals(src.project_sheets, src.part_specs)


def project_quote_counts(spark, root):
    """Per project: how many quotes name it."""
    mp = _mp(spark, root)
    return N.project_quote_counts(mp.src.project_sheets, mp.quotes)


def approval_lead_time(spark, root):
    """Whole days from a project's creation to its approval date."""
    src = _mp(spark, root).src
    return N.approval_lead_time(src.project_sheets, src.posts)


def approval_lead_by_agency(spark, root):
    """Per agency and creation month: median and 90th percentile of days to approval, share of projects never approved."""
    src = _mp(spark, root).src
    return N.approval_lead_by_agency(src.project_sheets, src.posts)


def capability_match_rate(spark, root):
    """Per manufacturer: the share of its bids, and of all quotes, whose milling and turning needs it meets."""
    mp = _mp(spark, root)
    return P.capability_match_rate(mp.quoted_projects, mp.manufacturers)


def purchase_price_trend(spark, root):
    """Every part's purchase price from month to month, per currency."""
    orders = spark.read.schema(PURCHASE_ORDERS).parquet(f"{root}/purchase_orders.parquet")
    return PR.purchase_price_trend(orders, _mp(spark, root).src.part_specs)


def check_links(spark, root):
    """References between entities whose target is missing or of the wrong type."""
    src = _mp(spark, root).src
    return U.check_links(src.posts, src.postmeta)


def enrich_projects(spark, root):
    """Projects with defaulted requirement flags, creation month, part totals, quote count and lead time."""
    return _mp(spark, root).projects_enriched


def standardize_countries(spark, root):
    """Manufacturers' country texts mapped to ISO codes; unknown texts give NULL."""
    return N.standardize_countries(_mp(spark, root).src.manufacturer_profiles)


def referenced_bid_ids(spark, root):
    """Bid ids named by quotes, how many quotes name each, and whether a bid post exists."""
    mp = _mp(spark, root)
    return N.referenced_bid_ids(mp.quotes, mp.src.posts)


def projects_with_many_quotes(spark, root):
    """Data check: projects named by more than one quote, with the quote ids."""
    return N.projects_with_many_quotes(_mp(spark, root).quotes)


# Bids ----------------------------------------------------------------------

def bid_lines(spark, root):
    """One row per line of each bid: part id, quantity, unit price and won flag, with the bid's manufacturer."""
    mp = _mp(spark, root)
    return B.bid_lines(mp.src.postmeta, mp.bids)


def award_options(spark, root):
    """Per quote and currency, the cheapest bid for the whole order beside the cheapest bid for each part."""
    mp = _mp(spark, root)
    return B.award_options(mp.quotes, B.bid_lines(mp.src.postmeta, mp.bids))


def bid_price_spread(spark, root):
    """Per part named by bid lines and currency: lines, bids, manufacturers and the range and mean of quoted unit prices."""
    return B.bid_price_spread(bid_lines(spark, root))


def bid_response_time(spark, root):
    """Whole days from each quote's creation to each bid it lists; negative where a bid predates its quote."""
    mp = _mp(spark, root)
    return B.bid_response_time(mp.quotes, mp.bids)


def manufacturer_response_summary(spark, root):
    """Per manufacturer and bid month: timed bids, median and 90th-percentile response days, bids before their quote."""
    return B.manufacturer_response_summary(bid_response_time(spark, root))


def bid_vs_purchase_price(spark, root):
    """Per part and currency with priced bid lines: quoted unit prices beside the purchase export's mean rate, and their ratio."""
    mp = _mp(spark, root)
    return B.bid_vs_purchase_price(bid_lines(spark, root), mp.parts, mp.src.purchase_lines)


def quote_outcome_by_agency(spark, root):
    """Per agency and quote month: quotes, quotes with a chosen bid and the mean number of competitors."""
    mp = _mp(spark, root)
    return B.quote_outcome_by_agency(mp.quotes, mp.quotes_enriched)


def bid_history(spark, root):
    """For every dated bid, its manufacturer's record up to that moment: bids, wins, days since the last, bids for the same agency."""
    mp = _mp(spark, root)
    return RC.bid_history(mp.bids, mp.src.project_sheets)


def manufacturer_strength(spark, root):
    """Per manufacturer: wins and losses against others on the same quotes, and a strength that counts whom it beat."""
    return RC.manufacturer_strength(materialize(_mp(spark, root).quotes_enriched, work_dir(spark, "manufacturer_strength")))


# Statistics ----------------------------------------------------------------

def monthly_win_rate(spark, root):
    """Per month and manufacturer: bids lost, won, total and the percentage won."""
    return M.monthly_win_rate(_mp(spark, root).bids)


def monthly_project_funnel(spark, root):
    """Per creation month: projects, quoted and approved projects and the conversion percentages."""
    return M.monthly_project_funnel(_mp(spark, root).projects_enriched)


def monthly_new_manufacturers(spark, root):
    """Manufacturers created per month."""
    return M.monthly_new_manufacturers(_mp(spark, root).manufacturers_enriched)


def success_by_competition(spark, root):
    """Per number of competitors: quotes with and without a chosen bid and the share with one."""
    return M.success_by_competition(_mp(spark, root).quotes_enriched)


def monthly_bid_volume(spark, root, manufacturer_id=None):
    """Bids and chosen bids per month, for all bids or one manufacturer."""
    return M.monthly_bid_volume(_mp(spark, root).bids, manufacturer_id)


def pooled_win_rate(spark, root):
    """Monthly win percentage pooled over all bids."""
    return M.pooled_win_rate(_mp(spark, root).bids)


def win_rate_percentiles(spark, root):
    """Per month, exact interpolated percentiles of the manufacturers' win rates."""
    return M.win_rate_percentiles(M.monthly_win_rate(_mp(spark, root).bids))


def win_rate_percentiles_approx(spark, root):
    """Per month, approximate percentiles of the win rates, each an observed rate, for very large inputs."""
    return M.win_rate_percentiles_approx(M.monthly_win_rate(_mp(spark, root).bids))


def manufacturer_scorecard(spark, root, manufacturer_id=None):
    """Per manufacturer and month with bids: profile, participation, bids, wins and win rate."""
    mp = _mp(spark, root)
    return M.manufacturer_scorecard(mp.manufacturers_enriched, M.monthly_win_rate(mp.bids), manufacturer_id)


def agency_scorecard(spark, root, agency_id=None):
    """Per agency: projects, quoted projects and distinct manufacturers that bid on them."""
    mp = _mp(spark, root)
    return M.agency_scorecard(mp.projects_enriched, mp.quotes_enriched, agency_id)


def participation_histogram(spark, root):
    """Manufacturers' participation counts in 60 equal-width bins."""
    return M.participation_histogram(_mp(spark, root).participation)


# Prices and drawings -------------------------------------------------------

def item_price_summary(spark, root):
    """Per purchased item: rate range, count and mean, quantity range and currency list."""
    return _mp(spark, root).price_summary


def price_line_stats(spark, root):
    """Every purchase line with its item's rate statistics and currency list."""
    return PR.price_line_stats(_mp(spark, root).src.purchase_lines)


def attach_prices(spark, root):
    """Parts with their item's purchase-price summary, matched on the exact name."""
    return _mp(spark, root).priced_parts


def estimate_project_cost(spark, root, currency="USD"):
    """What each project's parts cost in one currency, from purchases or else from parts of similar volume."""
    mp = _mp(spark, root)
    return PR.estimate_project_cost(mp.src.project_sheets, mp.src.part_specs, mp.parts, mp.part_features, mp.src.purchase_lines, currency)


def drawing_rows(spark, root):
    """Flatten the drawing files; the typed rows and the quarantined files are written, the rows returned."""
    mp = _mp(spark, root)
    out = work_dir(spark, "drawing_rows")
    D.quarantined_files(mp.src.drawing_files).write.mode("overwrite").parquet(f"{out}/quarantine")
    return materialize(mp.drawing_rows, f"{out}/drawing_rows")


def drawing_summary(spark, root):
    """Per drawing name: pages, material and volume sets, size count, mean tolerance and tolerance bands."""
    return _mp(spark, root).drawing_summary


def match_drawings(spark, root):
    """Each part paired with every drawing whose name starts with the part's name."""
    return _mp(spark, root).drawing_matches


def part_drawing_features(spark, root):
    """Each part's matched drawings reduced to counts, materials, sizes, tolerances and volume features."""
    return _mp(spark, root).part_features


def price_training_set(spark, root):
    """Parts usable for price learning: a mean purchase rate, a matched drawing and a positive volume."""
    return _mp(spark, root).price_training_set


# Pairs ---------------------------------------------------------------------

def candidate_pairs(spark, root):
    """Every quoted project crossed with every manufacturer, labelled 1 where the manufacturer bid."""
    return _mp(spark, root).candidate_pairs


def active_pairs(spark, root, threshold=P.DEFAULT_THRESHOLD):
    """Candidate pairs of manufacturers that bid on at least ``threshold`` quotes."""
    return _mp(spark, root).active_pairs(threshold)


def filter_capable_pairs(spark, root):
    """Active pairs whose manufacturer meets the project's milling and turning requirements."""
    return P.filter_capable_pairs(_mp(spark, root).active_pairs())


def relabel_incapable_pairs(spark, root):
    """Active pairs with the label forced to 0 where a required capability is missing."""
    return P.relabel_incapable_pairs(_mp(spark, root).active_pairs())


def agency_manufacturer_bids(spark, root):
    """Bids per agency and manufacturer, zero combinations included."""
    mp = _mp(spark, root)
    return P.agency_manufacturer_bids(mp.quoted_projects, mp.pair_manufacturers)


def top_manufacturers_per_agency(spark, root, k=2):
    """The ``k`` manufacturers that bid most often on each agency's quotes."""
    mp = _mp(spark, root)
    return P.top_manufacturers_per_agency(P.leading_agency_bids(mp.quoted_projects, mp.pair_manufacturers, k), k)


def project_part_details(spark, root):
    """Candidate pairs expanded to one row per listed part of the project, with part details."""
    mp = _mp(spark, root)
    return P.project_part_details(mp.quoted_projects, mp.pair_manufacturers, mp.src.project_sheets, mp.src.part_specs)


def cross_features(spark, root):
    """Crossed categorical features of the active pairs (manufacturer with project features, sheet-metal flags)."""
    return P.cross_features(_mp(spark, root).active_pairs_full())


# Rankings with the stand-in score ------------------------------------------

def label_score_matrix(spark, root):
    """Label and stand-in bid score for every project and active manufacturer, in long form."""
    return _mp(spark, root).label_scores()


def top_k_per_project(spark, root, k=5):
    """Top-k manufacturers per project; the ranking is written as a CSV export and read back."""
    out = work_dir(spark, "top_k_per_project")
    top = R.top_k_per_project(_stored_pair_sides(spark, root, out).leading_label_scores(k), k)
    path = f"{out}/export"
    X.write_csv_export(top, path, ["post_id_project", "rank"])
    return X._csv_reader(spark).schema(
        "post_id_project bigint, rank int, post_id_manuf bigint, score double, is_manuf_bid int").csv(path)


def _first_project(scored: DataFrame) -> int | None:
    row = scored.agg(F.min("post_id_project")).first()
    return row[0] if row else None


def rank_for_project(spark, root, project_id=None):
    """All active manufacturers of one project ranked by the stand-in score, with competitors and label."""
    mp = _mp(spark, root)
    if project_id is None:
        project_id = _first_project(mp.quoted_projects)
    return R.rank_for_project(mp.fixed_scored_pairs(), project_id)


def ranking_quality(spark, root, k=5):
    """Per-project ranking quality; the means and 10-bin histograms are written beside it."""
    out = work_dir(spark, "ranking_quality")
    mp = _stored_pair_sides(spark, root, out)
    top = R.top_k_per_project(mp.leading_label_scores(k), k)
    quality = materialize(V.ranking_quality(top, mp.quotes_enriched, k), f"{out}/per_project")
    means, hist = V.ranking_quality_report(quality)
    means.write.mode("overwrite").parquet(f"{out}/means")
    hist.write.mode("overwrite").parquet(f"{out}/histograms")
    return quality


def roc_pr_curves(spark, root, manufacturer_id=None):
    """Per manufacturer, ROC and precision-recall points at every distinct score threshold."""
    return V.roc_pr_curves(label_score_matrix(spark, root), manufacturer_id)


def score_distribution(spark, root):
    """Density histograms of each manufacturer's scores, positives and negatives apart."""
    return V.score_distribution(label_score_matrix(spark, root))


def prediction_summary(spark, root):
    """Per predicted class: mean score, number of pairs and actual bids."""
    return V.prediction_summary(label_score_matrix(spark, root))


# Models --------------------------------------------------------------------

def _training_rows(mp, out):
    """The weighted training rows, written to cut the lineage before fitting."""
    return materialize(mp.labelled_scenarios(), f"{out}/training_rows")


def _stored_pair_sides(spark, root, out) -> Marketplace:
    """The marketplace with both sides of its pairs written once, for jobs that read them several times."""
    return PL.store_pair_sides(_mp(spark, root), out)


def encode_features(spark, root):
    """One-hot encoding of the bid features of the active pairs; the fitted layout is saved."""
    out = work_dir(spark, "encode_features")
    mp = _stored_pair_sides(spark, root, out)
    model = ML.fit_encoding(_training_rows(mp, out))
    model.write().save(f"{out}/layout")
    encoded = P.pairs_with_values(mp.quoted_projects, mp.active_manufacturers(),
                                  lambda rows: model.transform(rows).select("scenario", "post_id_manuf", "features"))
    return encoded.select("post_id_quote", "post_id_manuf", "is_manuf_bid", "features")


def train_bid_model(spark, root):
    """Fit the bid classifier on the active pairs, save it, and score every training pair."""
    out = work_dir(spark, "train_bid_model")
    mp = _stored_pair_sides(spark, root, out)
    ML.fit_bid_model(_training_rows(mp, out)).write().save(f"{out}/model")
    scored = ML.score_pairs(ML.PipelineModel.load(f"{out}/model"), mp.quoted_projects, mp.active_manufacturers())
    return scored.select("post_id_quote", "post_id_manuf", "is_manuf_bid", "score")


def score_pairs(spark, root, project_ids=None, pairs=None, model_path=None):
    """Score (project, manufacturer) pairs with a saved bid model, trained first if no ``model_path`` is given.

    ``pairs`` is a DataFrame of post_id_project and post_id_manuf; without it, all
    active pairs are scored, or those of ``project_ids``.
    """
    out = work_dir(spark, "score_pairs")
    mp = _stored_pair_sides(spark, root, out)
    if model_path is None:
        model_path = f"{out}/model"
        ML.fit_bid_model(_training_rows(mp, out)).write().save(model_path)
    quoted = mp.quoted_projects
    if project_ids is not None:
        quoted = quoted.filter(F.col("post_id_project").isin(list(project_ids)))
    if pairs is not None:
        quoted = quoted.join(pairs, "post_id_project", "left_semi")
    scored = ML.score_pairs(ML.PipelineModel.load(model_path), quoted, mp.active_manufacturers())
    if pairs is not None:
        scored = scored.join(pairs, ["post_id_project", "post_id_manuf"], "left_semi")
    return scored.select("post_id_quote", "post_id_project", "post_id_manuf", "score")


def train_bid_forest(spark, root):
    """Random-forest bid classifier (100 trees, depth 10, seed 42), saved, with every training pair scored."""
    out = work_dir(spark, "train_bid_forest")
    mp = _stored_pair_sides(spark, root, out)
    ML.fit_bid_forest(_training_rows(mp, out)).write().save(f"{out}/model")
    scored = ML.score_pairs(ML.PipelineModel.load(f"{out}/model"), mp.quoted_projects, mp.active_manufacturers())
    return scored.select("post_id_quote", "post_id_manuf", "is_manuf_bid", "score").withColumn("prediction", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def train_bid_network(spark, root, hidden=(8,), max_iter=60):
    """Fit a layered network for the bid label, save it, and score every training pair.

    ``hidden`` gives the widths of its hidden layers, ``max_iter`` the training rounds.  The
    ROC AUC of network and linear model on held-out projects is written beside the model.
    """
    out = work_dir(spark, "train_bid_network")
    mp = _stored_pair_sides(spark, root, out)
    quoted = mp.quoted_projects.withColumn("is_held_out", ML.held_out("post_id_project"))
    rows = materialize(P.labelled_scenarios(quoted, mp.pair_manufacturers, extra=("is_held_out",)), f"{out}/training_rows")

    def fit(chosen):
        return ML.fit_bid_network(chosen, hidden=tuple(hidden), max_iter=max_iter)

    fit(rows).write().save(f"{out}/model")
    train, test = rows.filter("not is_held_out"), rows.filter("is_held_out")
    aucs = [(name, ML.auc(how(train), test)) for name, how in (("network", fit), ("linear", ML.fit_bid_model))]
    spark.createDataFrame(aucs, "model string, held_out_auc double").write.parquet(f"{out}/held_out_auc")
    scored = ML.score_pairs(ML.PipelineModel.load(f"{out}/model"), mp.quoted_projects, mp.active_manufacturers())
    return scored.select("post_id_quote", "post_id_manuf", "is_manuf_bid", "score")


def choose_bid_model(spark, root, settings=MC.SETTINGS, folds=5):
    """Compare settings of the bid model by cross-validation over projects; the best is trained on all pairs and saved.

    ``settings`` maps names to arguments of ``fit_bid_model``.  The name of the chosen one is written beside the model.
    """
    mp = _mp(spark, root)
    out = work_dir(spark, "choose_bid_model")
    quoted = materialize(mp.quoted_projects.withColumn("fold", MC.fold_of("post_id_project", folds)), f"{out}/quotes")
    manufacturers = materialize(mp.pair_manufacturers, f"{out}/manufacturers")
    rows = materialize(P.labelled_scenarios(quoted, manufacturers, extra=("fold",)), f"{out}/training_rows")
    schema = "setting string, fold int, num_projects bigint, num_pairs bigint, auc double, mean_auc double, is_chosen boolean"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    results = MC.cross_validate(rows, settings)
    means = MC.mean_scores(results)
    chosen = max(settings, key=lambda name: (means[name] is not None, means[name]))
    ML.fit_bid_model(MC.merge_folds(rows)[0], **settings[chosen]).write().save(f"{out}/model")
    spark.createDataFrame([(chosen, str(settings[chosen]))], "setting string, arguments string").write.parquet(f"{out}/setting")
    sizes = quoted.groupBy("fold").agg(F.count_distinct("post_id_project").alias("num_projects")).join(
        rows.groupBy("fold").agg(F.sum(P.PAIR_COUNT).alias("num_pairs")), "fold")
    found = spark.createDataFrame([(n, f, auc, means[n], n == chosen) for n, f, auc in results],
                                  "setting string, fold int, auc double, mean_auc double, is_chosen boolean")
    return found.join(sizes, "fold").select("setting", "fold", "num_projects", "num_pairs", "auc", "mean_auc", "is_chosen")


def backtest_bid_model(spark, root, share=0.8, cutoff=None, k=5):
    """Hits of the bid model fitted on earlier quotes, per later quote, beside those of a ranking by earlier bids.

    ``cutoff`` is the timestamp that parts them; by default, the date at ``share``
    of all dated quotes.  The total hits are written beside the result.
    """
    mp = _mp(spark, root)
    out = work_dir(spark, "backtest_bid_model")
    dates = mp.quotes.select(F.col("post_id").alias("post_id_quote"), "post_date").filter("post_date is not null")
    quoted = materialize(mp.quoted_projects.join(dates, "post_id_quote"), f"{out}/quotes")
    at = BT.microseconds("post_date")
    start = F.lit(BT.value_at_share(quoted.select(at), share)) if cutoff is None else BT.microseconds(F.lit(cutoff).cast("timestamp_ntz"))
    earlier, later = quoted.filter(at < start), quoted.filter(at >= start)
    manufacturers = materialize(mp.pair_manufacturers, f"{out}/manufacturers")
    training = materialize(P.labelled_scenarios(earlier, manufacturers), f"{out}/training_rows")
    if training.isEmpty():  # no manufacturer has enough earlier bids to be ranked
        return spark.createDataFrame([], "post_id_quote bigint, num_bidders bigint, hits bigint, popular_hits bigint")
    model = ML.fit_bid_model(training)
    model.write().save(f"{out}/model")
    # The reloaded model holds what scoring needs and nothing of its training.
    model = ML.PipelineModel.load(f"{out}/model")
    hits = materialize(BT.backtest(model, later, P.active_manufacturers(earlier, manufacturers), k), f"{out}/hits")
    hits.agg(F.sum("hits").alias("hits"), F.sum("popular_hits").alias("popular_hits")).write.parquet(f"{out}/total_hits")
    return hits


def train_price_model(spark, root):
    """Price regression on the volume bucket, saved, with predictions for the training parts."""
    out = work_dir(spark, "train_price_model")
    training = materialize(_mp(spark, root).price_training_set, f"{out}/training")
    model = ML.fit_price_model(training)
    model.write().overwrite().save(f"{out}/model")
    return ML.predict_price(model, training, ["post_id", "max_enclosing_cuboid_volume_bucketed", "rate_mean"])


def predict_part_prices(spark, root, features=PP.DRAWING_FEATURES):
    """Predicted price of every part with a drawing, learned from several drawing features; the model is saved.

    Its error on held-out parts is written beside it, with that of the mean price per volume bucket.
    """
    mp = _mp(spark, root)
    out = work_dir(spark, "predict_part_prices")
    parts = materialize(PP.parts_with_drawings(mp.parts, mp.part_features, mp.priced_parts), f"{out}/parts")
    training = parts.filter("is_usable and not is_held_out")
    if training.isEmpty():
        raise ValueError("no part has both a purchase price and a drawing to learn from")
    PP.fit_part_prices(training, features).write().save(f"{out}/model")
    predicted = ML.predict_price(ML.PipelineModel.load(f"{out}/model"), parts, ["post_id", "rate_mean", "is_held_out", PP.BUCKET])
    predicted = materialize(predicted, f"{out}/predicted")
    PP.held_out_errors(predicted, training).write.parquet(f"{out}/held_out_errors")
    return predicted.drop(PP.BUCKET)


def price_grid(spark, root):
    """Predicted price for every observed feature combination, written as a CSV export."""
    out = work_dir(spark, "price_grid")
    training = materialize(_mp(spark, root).price_training_set, f"{out}/training")
    grid = ML.price_grid(ML.fit_price_model(training), training)
    X.write_csv_export(grid, f"{out}/export", ML.PRICE_FEATURES)
    return grid


def price_error(spark, root):
    """Held-out error of the price model (80/20 by hash of post_id); MSE and ratio histogram are written."""
    out = work_dir(spark, "price_error")
    data = materialize(_mp(spark, root).price_training_set, f"{out}/training")
    train, test = ML.holdout_split(data, "post_id", holdout_buckets=2, buckets=10)
    pred = ML.predict_price(ML.fit_price_model(train), test, ["post_id", "rate_mean"])
    errors = pred.select("post_id", F.col("rate_mean").alias("actual"), F.col("pred_price").alias("predicted"))
    errors = materialize(errors.withColumn("ratio", V.price_ratio()), f"{out}/errors")
    mse, hist = V.price_error_report(errors)
    mse.write.mode("overwrite").parquet(f"{out}/mse")
    hist.write.mode("overwrite").parquet(f"{out}/ratio_histogram")
    return errors


def rank_for_scenario(spark, root, scenarios=None, model_path=None):
    """Rank the trained manufacturers for ``scenarios``, by default every one observed among projects.

    A saved bid model is used where ``model_path`` names one; otherwise one is trained.
    """
    out = work_dir(spark, "rank_for_scenario")
    mp = _stored_pair_sides(spark, root, out)
    if model_path is None:
        model = ML.fit_bid_model(_training_rows(mp, out))
    else:
        model = ML.PipelineModel.load(model_path)
    scenarios = mp.project_scenarios if scenarios is None else scenarios
    return ML.rank_for_scenario(model, scenarios, mp.active_manufacturers()).select(
        *R.SCENARIO_COLUMNS, "post_id_manuf", "score", "rank")


# Recommendation tables -----------------------------------------------------

def recommendation_grid(spark, root, k=10, should_filter_out_pending_vendors=False):
    """Top-``k`` manufacturers for every combination of observed project feature values."""
    mp = _mp(spark, root)
    return R.recommendation_grid(mp.scenarios, mp.active_manufacturers(), R.grid_score_a, k,
                                 should_filter_out_pending_vendors)


def _grid_b(spark, root, k=10):
    mp = _mp(spark, root)
    return R.recommendation_grid(mp.scenarios, mp.active_manufacturers(), R.grid_score_b, k)


def recommendations_export(spark, root):
    """The recommendation grid written as a CSV export and read back with its types."""
    path = work_dir(spark, "recommendations_export")
    X.write_recommendations(recommendation_grid(spark, root), path)
    return X.read_recommendations_typed(spark, path)


def read_recommendations(spark, root):
    """A recommendation export read back, scenario columns as text and ranking columns typed."""
    path = work_dir(spark, "read_recommendations")
    X.write_recommendations(recommendation_grid(spark, root), path)
    return X.read_recommendations(spark, path)


def publish_recommendations(spark, root, k=10, should_filter_out_pending_vendors=False):
    """Train the bid model and publish its ``k`` best manufacturers for every combination of project features.

    The model bundle and the CSV export are written.
    """
    out = work_dir(spark, "publish_recommendations")
    mp = _stored_pair_sides(spark, root, out)
    ML.save_bundle(ML.fit_bid_model(_training_rows(mp, out)), PL.bundle_manufacturers(mp), f"{out}/bundle")
    model, manufacturers, _ = ML.load_bundle(spark, f"{out}/bundle")
    if should_filter_out_pending_vendors:
        manufacturers = manufacturers.filter(~F.col("vendor_status").eqNullSafe("pending_vendor"))
    scenarios = materialize(mp.scenarios, f"{out}/scenarios")
    details = manufacturers.select("post_id_manuf", "manufacturer_name", "manufacture_country", "vendor_status")
    grid = ML.recommend_for_scenarios(model, scenarios, manufacturers, k).join(details, "post_id_manuf")
    grid = materialize(grid.select(*R.SCENARIO_COLUMNS, *R.GRID_RANK_COLUMNS), f"{out}/grid")
    X.write_recommendations(grid, f"{out}/export")
    return grid


def lookup_recommendations(spark, root, requests=None, countries=None, k=20):
    """Stored rankings of requested scenarios, optionally only manufacturers of given countries."""
    grid = recommendation_grid(spark, root)
    if requests is None:
        requests = _mp(spark, root).project_scenarios
    return R.lookup_recommendations(grid, requests, countries, k)


def compare_rankings(spark, root):
    """A second model's ranking beside the first for each scenario and rank."""
    return R.compare_rankings(recommendation_grid(spark, root), _grid_b(spark, root))


def scenario_domains(spark, root):
    """Distinct values of each scenario column, and the countries of both rankings."""
    return R.scenario_domains(recommendation_grid(spark, root), _grid_b(spark, root))


def check_comparable_rankings(spark, root):
    """Differences of columns, values and scenarios between two rankings; none means comparable."""
    return R.check_comparable_rankings(recommendation_grid(spark, root), _grid_b(spark, root))


# Whole runs, snapshots and bundles -----------------------------------------

def load_source_tables(spark, root):
    """Ingest every source with its declared schema, store typed copies and quarantine rejected rows."""
    return PL.load_source_tables(spark, root, work_dir(spark, "load_source_tables"))


def build_marketplace(spark, root):
    """Whole batch run writing every entity, enrichment, pair table, training set, statistic and check."""
    return PL.build_marketplace(spark, root, work_dir(spark, "build_marketplace"))


def serving_snapshot(spark, root):
    """Write the five serving tables, reload them, and report whether each came back equal."""
    return PL.serving_snapshot(spark, root, work_dir(spark, "serving_snapshot"))


def model_bundle(spark, root):
    """Save a bundle, reload it, and score the active pairs with both models."""
    out = work_dir(spark, "model_bundle")
    mp = _stored_pair_sides(spark, root, out)
    model = ML.fit_bid_model(_training_rows(mp, out))

    def score_twice(rows):
        saved = materialize(ML.score_with(model, rows, rows.columns).withColumnRenamed("score", "score_saved"), f"{out}/scores_saved")
        ML.save_bundle(model, PL.bundle_manufacturers(mp), f"{out}/bundle")
        reloaded_model, _, _ = ML.load_bundle(spark, f"{out}/bundle")
        return ML.score_with(reloaded_model, saved, ["scenario", "post_id_manuf", "score_saved"]).withColumnRenamed("score", "score_reloaded")

    scored = P.pairs_with_values(mp.quoted_projects, mp.active_manufacturers(), score_twice)
    return scored.select("post_id_quote", "post_id_manuf", "score_saved", "score_reloaded")


def recommend_for_new_project(spark, root, scenarios=None, bundle_path=None):
    """Serve rankings for ``scenarios`` from a saved bundle alone.

    Without ``bundle_path`` a bundle is built first; without ``scenarios``, those of the projects are ranked.
    """
    out = work_dir(spark, "recommend_for_new_project")
    if bundle_path is None:
        mp = _stored_pair_sides(spark, root, out)
        bundle_path = f"{out}/bundle"
        ML.save_bundle(ML.fit_bid_model(_training_rows(mp, out)), PL.bundle_manufacturers(mp), bundle_path)
    if scenarios is None:
        scenarios = materialize(_mp(spark, root).project_scenarios, f"{out}/scenarios")
    return ML.recommend_for_new_project(spark, bundle_path, scenarios)


def train_and_evaluate_bid_model(spark, root):
    """Train the bid model, rank every project with it and report ranking quality."""
    quality, _ = PL.train_and_evaluate_bid_model(spark, root, work_dir(spark, "train_and_evaluate_bid_model"))
    return quality


# Audit ---------------------------------------------------------------------

def _audit_tables(spark, root, names=AUDIT_TABLES) -> dict[str, DataFrame]:
    src = _mp(spark, root).src
    return {n: src.table(n) for n in names}


ID_TABLES = tuple(U.ID_COLUMNS)


def _first_quote(tables) -> int | None:
    return tables["quote_sheets"].agg(F.min("post_id")).first()[0]


def _first_part_name(tables) -> str:
    return tables["part_specs"].filter(F.length("name") > 0).orderBy("post_id").select("name").first()[0]


def find_entity(spark, root, entity_id=None):
    """Every place an id occurs: id columns by equality, text ids by trimmed text, id lists by membership."""
    tables = _audit_tables(spark, root, ID_TABLES)
    return U.find_entity(tables, _first_quote(tables) if entity_id is None else entity_id)


def find_text(spark, root, needle=None):
    """Case-sensitive literal substring search over every column of the source tables."""
    tables = _audit_tables(spark, root)
    return U.find_text(tables, _first_part_name(tables) if needle is None else needle)


def find_entity_in_index(spark, root, entity_id=None, index=None):
    """As ``find_entity``, from the stored index at ``index``; without one, it is written first."""
    tables = _audit_tables(spark, root, ID_TABLES)
    if index is None:
        index = f"{work_dir(spark, 'id_index')}/ids"
        SI.write_id_index(tables, index)
    return SI.find_entity(spark, index, _first_quote(tables) if entity_id is None else entity_id)


def find_text_in_index(spark, root, needle=None, index=None):
    """As ``find_text``, from the stored index at ``index``; without one, it is written first."""
    tables = _audit_tables(spark, root)
    if index is None:
        index = work_dir(spark, "text_index")
        SI.write_text_index(tables, index)
    return SI.find_text(spark, index, _first_part_name(tables) if needle is None else needle)


def reconcile_projects(spark, root):
    """Project attributes of the key/value store compared with the project export, row by row."""
    src = _mp(spark, root).src
    return U.reconcile_projects(src.posts, src.postmeta, src.project_sheets)


# Incremental maintenance ---------------------------------------------------

def stream_current_attributes(spark, root):
    """Latest attribute values kept by a restartable stream over the attribute files."""
    out = work_dir(spark, "stream_current_attributes")
    # The pattern matches the table both as one file and as a folder of files.
    return S.stream_current_attributes(spark, f"{root}/postmeta.parquet*", f"{out}/table", f"{out}/checkpoint")


def stream_drawing_status(spark, root):
    """Which drawing result directories are complete, kept by a restartable stream over the result files."""
    out = work_dir(spark, "stream_drawing_status")
    return AR.stream_drawing_status(spark, f"{root}/drawing_files.parquet*", f"{out}/files", f"{out}/checkpoint")


def upsert_current_attributes(spark, root, n_batches=10):
    """Apply the writes in meta_id-range batches, newest range first, stopping halfway; the next run applies the rest."""
    table = f"{work_dir(spark, 'upsert_current_attributes')}/table"
    postmeta = _mp(spark, root).src.postmeta
    first, last = postmeta.agg(F.min("meta_id"), F.max("meta_id")).first()
    ids = ((last or 0) - (first or 0)) // n_batches + 1
    S.upsert_current_attributes(spark, postmeta, table, ids, newest_first=True, at_most=n_batches // 2)
    return S.upsert_current_attributes(spark, postmeta, table, ids)
