"""A small connected portfolio (invented names) with figures worked out by hand.

Two companies, two projects each, two clusters per project (A-D in the first
company, E-H in the second), six units per cluster. Six customers buy unit 1 of
clusters A-F; sixteen payments; forty-two cumulative site reports. Every row is
made up for the test and written in one instant, so all creation times tie.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estate_analytics.operators.scope import Principal
from estate_analytics.plans import audits, listings, rollups, views
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.tables import Tables

NOW = dt.datetime(2025, 1, 1, 8, 0, 0)
TYPES = [("Type 36", "72", "36", 350_000_000), ("Type 45", "90", "45", 500_000_000),
         ("Type 60", "120", "60", 650_000_000), ("Type 72", "150", "72", 850_000_000)]
STAGE_PCTS = [10, 25, 45, 65, 80, 95, 100]
#: Reports per unit (the first n stages), and who wrote them.
REPORTS = {"A-1": (7, "ad1"), "B-1": (5, "ad1"), "C-1": (4, "ad2"), "D-1": (3, "ad2"),
           "E-1": (7, "ad2"), "F-1": (2, "ad2"), "A-2": (4, "ad1"), "B-2": (3, "ad1"),
           "C-2": (2, "ad2"), "E-2": (5, "ad2")}


def _frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    companies = [dict(id=f"co{i}", name=f"PT Contoh {i}", code=f"C{i}", created_at=NOW,
                      updated_at=NOW, seq=i) for i in (1, 2)]
    users = [dict(id="sa", name="Super", email="sa@mail.example", role="super_admin")]
    users += [dict(id=f"ad{i}", company_id=f"co{i}", name=f"Admin {i}", email=f"ad{i}@mail.example",
                   role="admin") for i in (1, 2)]
    users += [dict(id=f"cu{i}", name=f"Customer {i}", email=f"cu{i}@mail.example", role="customer")
              for i in range(1, 9)]
    for u in users:
        u.update(status="active", created_at=NOW, updated_at=NOW, seq=1)
    projects = [dict(id=f"p{i}", company_id="co1" if i <= 2 else "co2", name=f"Project {i}",
                     location="Somewhere", status="active", created_at=NOW, updated_at=NOW, seq=i)
                for i in range(1, 5)]
    letters = "ABCDEFGH"
    clusters = [dict(id=f"cl{l}", project_id=f"p{i // 2 + 1}", name=f"Cluster {l}", planned_units=6,
                     created_at=NOW, updated_at=NOW, seq=i) for i, l in enumerate(letters)]
    last = {k: STAGE_PCTS[n - 1] for k, (n, _) in REPORTS.items()}
    units = []
    for l in letters:
        for u in range(1, 7):
            kind = TYPES[(u - 1) % 4]
            pct = last.get(f"{l}-{u}", 0)
            status = "completed" if pct == 100 else ("in_progress" if pct else "not_started")
            units.append(dict(id=f"u{l}{u}", cluster_id=f"cl{l}", unit_number=f"Blok {l}-{u}",
                              house_type=kind[0], land_area=Decimal(kind[1]),
                              building_area=Decimal(kind[2]), build_status=status,
                              progress_pct=pct, created_at=NOW, updated_at=NOW, seq=1))
    plans = {"A": ("cash", None, [350_000_000]), "B": ("mortgage", 180, [70_000_000]),
             "C": ("instalment", 24, [14_583_333] * 8), "D": ("mortgage", 120, [105_000_000]),
             "E": ("cash", None, [350_000_000]), "F": ("instalment", 12, [29_166_667] * 4)}
    assignments, payments = [], []
    for i, (l, (method, term, pays)) in enumerate(plans.items()):
        assignments.append(dict(id=f"as{l}", user_id=f"cu{i + 1}", unit_id=f"u{l}1",
                                purchased_on=dt.date(2024, 1, 1), status="active",
                                payment_method=method, price=Decimal(350_000_000),
                                paid_total=Decimal(sum(pays)), term_months=term, created_at=NOW,
                                updated_at=NOW, seq=i))
        for j, amount in enumerate(pays):
            payments.append(dict(id=f"pay{l}{j}", assignment_id=f"as{l}", amount=Decimal(amount),
                                 paid_on=dt.date(2024, 1, 1) + dt.timedelta(days=30 * j),
                                 created_at=NOW, seq=100 * i + j))
    progress = []
    for key, (n, author) in REPORTS.items():
        for s in range(n):
            progress.append(dict(id=f"r{key}{s}", unit_id=f"u{key.replace('-', '')}",
                                 stage=f"Stage {s + 1}", progress_pct=STAGE_PCTS[s],
                                 reported_on=dt.date(2024, 2, 1) + dt.timedelta(days=20 * s),
                                 created_by=author, created_at=NOW, updated_at=NOW, seq=s))
    frames = {"companies": companies, "users": users, "projects": projects, "clusters": clusters,
              "units": units, "assignments": assignments, "payments": payments,
              "progress": progress, "media": [], "change_requests": [], "api_requests": []}
    return Tables(spark, str(tmp_path_factory.mktemp("golden")),
                  overrides={k: _frame(spark, k, v) for k, v in frames.items()})


COUNTS = {None: (48, 2, 8, 38, 4, 4, 0, 0, 6, 6, 6, 6),
          "co1": (24, 1, 6, 17, 2, 2, 0, 0, 4, 4, 4, 4),
          "co2": (24, 1, 2, 21, 2, 2, 0, 0, 2, 2, 2, 2)}


def test_payments_and_percent_paid(golden):
    paid = {r.assignment_id: r.paid_total for r in rollups.refresh_paid_totals(golden).collect()}
    assert sum(paid.values()) == Decimal("1108333332")
    assert paid["asC"] == Decimal("116666664") and paid["asF"] == Decimal("116666668")
    pct = {r.assignment_id: str(r.percent_paid) for r in views.contract_detail(golden).collect()}
    assert pct == {"asA": "100.00", "asB": "20.00", "asC": "33.33", "asD": "30.00",
                   "asE": "100.00", "asF": "33.33"}


def test_views_and_scopes(golden):
    detail = views.progress_detail(golden)
    assert detail.count() == 42
    assert detail.where(F.col("buyer_id").isNull()).count() == 14
    for company in ("co1", "co2"):
        who = Principal("admin", company)
        assert listings.user_directory(golden, who, limit=100).count() == 9


def test_tenant_isolation_flags_the_other_companys_admin(golden):
    flagged = audits.tenant_isolation_audit(golden).collect()
    assert len(flagged) == 9
    assert {r.unit_id for r in flagged} == {"uC1", "uC2", "uD1"}
    assert {r.author_id for r in flagged} == {"ad2"}


def test_ties_break_by_id(golden):
    page = listings.project_listing(golden, Principal("super_admin")).orderBy("rank").collect()
    assert [r.id for r in page] == ["p1", "p2", "p3", "p4"]
