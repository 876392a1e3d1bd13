"""The alert history from text bulletins, on made-up rows that a person can check."""

from datetime import date, datetime, timezone

from tabassure.plans import heat
from tabassure.sources.tables import read_table

HEADER = "area,observation_date,temp_max_c,alert_level,issued_at"
GOOD = [
    "North,2024-07-01,30.0,Green,2024-07-01T07:00:00Z",
    "Coast,2024-07-01,31.0,Amber,  01/07/2024 09:00 ",
    "Hills,2024-07-01,31.0,Amber,2024-07-01 08:30:00",
    "North,2024-07-02,30.0,Amber,",
    "North,2024-07-04,30.0,Amber,2024-07-04T07:00:00Z",
    "North,2024-10-01,30.0,Red,2024-10-01T07:00:00Z",
]
BAD = {
    "North,2024-07-05,30.0,Green,yesterday": ["unreadable issue time"],
    "North,2024-07-05,30.0,Green,2024-07-05T07:00:00": ["unreadable issue time"],
    "North,2024-07-05,30.0,Green,31/02/2024 07:00": ["unreadable issue time"],
    "North,2024-07-05,30.0,amber,": ["unknown alert level"],
    "North,2024-07-05,30.0,,": ["unknown alert level"],
    "Nowhere,2024-07-05,30.0,Red,": ["unknown area"],
    "North,05.07.2024,30.0,Red,": ["unreadable date"],
    ",2024-07-05,30.0,Purple,noon": ["unreadable issue time", "unknown alert level", "unknown area"],
}


def test_history_and_quarantine_from_csv(spark, tmp_path):
    (tmp_path / "bulletins.csv").write_text("\n".join([HEADER, *GOOD, *BAD]))
    texts = read_table(spark, str(tmp_path / "bulletins.csv"), as_text=True)
    assert {t for _, t in texts.dtypes} == {"string"}
    regions = spark.createDataFrame([("North", "A"), ("North", "B"), ("Coast", "A"), ("Hills", "A"), ("Hills", "A"), (None, "A")],
                                    "area string, region string")
    rows, bad = heat.read_bulletins(texts, regions)
    assert sorted((r.area or "", r.observation_date, r.alert_level or "", r.issued_at or "", r.reasons) for r in bad.collect()) == \
        sorted((*(line.split(",")[i] for i in (0, 1, 3, 4)), reasons) for line, reasons in BAD.items())
    got = {(r.region, r.alert_date): (r.alert_level, r.in_alert_season, r.consecutive_days_at_level,
                                      r.issued_at and r.issued_at.astimezone(timezone.utc).replace(tzinfo=None))
           for r in heat.alert_history(rows).collect()}
    first, second, fourth, autumn = date(2024, 7, 1), date(2024, 7, 2), date(2024, 7, 4), date(2024, 10, 1)
    assert {k[1]: v for k, v in got.items() if k[0] == "A"} == {
        first: ("Amber", True, 1, datetime(2024, 7, 1, 8, 30)), second: ("Amber", True, 2, None),
        fourth: ("Amber", True, 1, datetime(2024, 7, 4, 7)), autumn: ("Red", False, 1, datetime(2024, 10, 1, 7))}
    assert got["B", first][0] == "Green" and got["B", second][2] == 1 and len(got) == 8


def test_typed_csv(spark, tmp_path):
    (tmp_path / "typed.txt").write_text("\n".join([HEADER, *GOOD]))
    typed = read_table(spark, str(tmp_path / "typed.txt"))
    assert dict(typed.dtypes)["temp_max_c"] == "double" and dict(typed.dtypes)["observation_date"] == "date"
