import pytest

from tabassure.plans import heat, licences, messages, public_sql, register
from tests.conftest import assert_matches_sql

CASES = [
    (messages.message_segment_summary, public_sql.MESSAGE_SEGMENT_SUMMARY),
    (messages.message_segment_lift, public_sql.MESSAGE_SEGMENT_LIFT),
    (messages.message_text_features, public_sql.MESSAGE_TEXT_FEATURES),
    (messages.message_term_weights, public_sql.MESSAGE_TERM_WEIGHTS),
    (messages.defect_flag_rate, public_sql.DEFECT_FLAG_RATE),
    (messages.defect_hard_negative_overlap, public_sql.DEFECT_HARD_NEGATIVE_OVERLAP),
    (messages.defect_rare_categories, public_sql.DEFECT_RARE_CATEGORIES),
    (messages.message_classification_report, public_sql.MESSAGE_CLASSIFICATION_REPORT),
    (messages.message_precision_recall, public_sql.MESSAGE_PRECISION_RECALL),
    (heat.alert_frequency_table, public_sql.ALERT_FREQUENCY_TABLE),
    (heat.heat_index_days, public_sql.HEAT_INDEX_DAYS),
    (heat.alert_consecutive_days, public_sql.ALERT_CONSECUTIVE_DAYS),
    (heat.defect_out_of_season_alerts, public_sql.DEFECT_OUT_OF_SEASON_ALERTS),
    (register.check_pair_order, public_sql.CHECK_PAIR_ORDER),
    (register.defect_withheld_detail_alignment, public_sql.DEFECT_WITHHELD_DETAIL_ALIGNMENT),
    (register.mask_withheld_declarations, public_sql.MASK_WITHHELD_DECLARATIONS),
    (register.publish_interests_register, public_sql.PUBLISH_INTERESTS_REGISTER),
    (licences.licence_gate, public_sql.LICENCE_GATE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_root), duck_odd, sql)


def test_split_counts_per_stratum(spark, root, duck):
    out = messages.message_stratified_split(spark, root)
    got = {r.is_flagged: r["count"] for r in out.where("split = 'test'").groupBy("is_flagged").count().collect()}
    want = dict(duck.execute(public_sql.MESSAGE_STRATIFIED_SPLIT_COUNTS).fetchall())
    assert got == want
    again = {r.message_id: r.split for r in messages.message_stratified_split(spark, root).repartition(7).collect()}
    assert again == {r.message_id: r.split for r in out.collect()}


def test_forbidden_patterns(spark):
    from tabassure.operators.checks import evaluate_rules, forbidden_pattern_rule
    # made-up contact details for the test
    rows = [("write to a.b@example.org today",), ("call 020 7946 0000 1",), ("ring 0207-946-0000",),
            ("nothing here 12345",), (None,)]
    df = spark.createDataFrame(rows, "text string")
    out = evaluate_rules(df, [forbidden_pattern_rule("text", messages.EMAIL_PATTERN, "email"),
                              forbidden_pattern_rule("text", messages.PHONE_PATTERN, "phone")])
    got = {r.check_id: (r.element_count, r.unexpected_count) for r in out.collect()}
    assert got == {"email": (4, 1), "phone": (4, 2)}


def test_feature_overlap_and_classifier(spark, root):
    rows = {r.feature: r for r in messages.message_feature_overlap(spark, root).collect()}
    assert set(rows) == {"channel", "urgency", "target_role", "sentiment_score", "repeat_sender_count"}
    assert rows["channel"].kind == "text" and rows["sentiment_score"].width is not None
    scored = messages.message_flag_classifier(spark, root)
    pdf = scored.toPandas()
    assert set(pdf.weighting) == {"balanced", "unweighted"}
    truth = {r.message_id: r.is_flagged for r in messages.messages(spark, root).collect()}
    pdf["y"] = pdf.message_id.map(truth)

    def recall(w):
        part = pdf[(pdf.weighting == w) & pdf.y]
        return part.prediction.mean()
    assert recall("balanced") >= recall("unweighted")


def test_licence_gate_removes_payload(spark):
    from tabassure.operators.joins import apply_licence_gate, licence_gate
    # made-up sources and rows
    src = spark.createDataFrame([("a", "CC0-1.0", True, True, "u"), ("b", "proprietary", True, True, "u")],
                                "source_id string, licence string, redistributable boolean, reviewed boolean, "
                                "evidence_url string")
    rows = spark.createDataFrame([(1, "a", "text"), (2, "b", "text"), (3, "zz", "text")],
                                 "id int, source string, body string")
    got = {r.id: (r.body, r.decision) for r in apply_licence_gate(rows, licence_gate(src), "source", ["body"]).collect()}
    assert got == {1: ("text", "mirrored"), 2: (None, "pointer_only"), 3: (None, "pointer_only")}


def test_public_register_gives_up_detail_only_where_needed(spark, tmp_path):
    # made-up members: (authority, ward, role, committee, number of members, declarations of each)
    groups = [("A", "north", "chair", "x", 5, 1), ("A", "south", "chair", "x", 3, 9), ("A", "east", "chair", "x", 2, 1),
              ("A", "south", "clerk", "x", 2, 1), ("A", "south", "clerk", "y", 3, 1), ("A", "west", "guest", "y", 1, 1),
              ("B", "west", "guest", "x", 3, 1), ("B", None, "chair", None, 2, 1), ("C", "north", "chair", "x", 4, 9)]
    rows = [(f"{g}-{m}-{i}", f"{g}-{m}", *group[:4], "gift", "a pen", m == 0)
            for g, group in enumerate(groups) for m in range(group[4]) for i in range(group[5])]
    declared = spark.createDataFrame(rows, "declaration_id string, member_id string, authority string, ward string, role string, "
                                           "committee string, declaration_category string, declaration_detail string, withheld boolean")
    with pytest.warns(UserWarning, match="suppressed"):
        public = register.publish_interests_register_to(declared, str(tmp_path))
    shown = {(int(r.declaration_id[0]), r.authority, r.ward, r.role, r.committee) for r in public.collect()}
    assert shown == {(0, "A", "north", "chair", "x"), (1, "A", None, "chair", "x"), (2, "A", None, "chair", "x"),
                     (3, "A", None, "clerk", None), (4, "A", None, "clerk", None),
                     (6, "B", None, None, None), (7, "B", None, None, None)}
    assert "member_id" not in public.columns
    assert public.where("withheld and (declaration_detail is not null or declaration_category <> 'Withheld')").count() == 0
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert (report.rows_in, report.rows_suppressed, report.warning) == (len(rows), 37, True)
