"""Every job that has reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from shelfwise.plans import conformed, stock
from tests.oracle import assert_same, duck

CASES = [
    (conformed.format_shipments, conformed.FORMAT_SHIPMENTS_SQL),
    (conformed.format_inventory, conformed.FORMAT_INVENTORY_SQL),
    (conformed.format_product_prices, conformed.FORMAT_PRODUCT_PRICES_SQL),
    (conformed.format_transactions, conformed.FORMAT_TRANSACTIONS_SQL),
    (conformed.format_sales, conformed.FORMAT_SALES_SQL),
    (conformed.format_products, conformed.FORMAT_PRODUCTS_SQL),
    (conformed.format_customers, conformed.FORMAT_CUSTOMERS_SQL),
    (conformed.format_offers, conformed.FORMAT_OFFERS_SQL),
    (conformed.format_forecast, conformed.FORMAT_FORECAST_SQL),
    (conformed.format_population, conformed.FORMAT_POPULATION_SQL),
    (conformed.incremental_extract, conformed.INCREMENTAL_EXTRACT_SQL),
    (conformed.check_foreign_keys, conformed.CHECK_FOREIGN_KEYS_SQL),
    (conformed.check_primary_keys, conformed.CHECK_PRIMARY_KEYS_SQL),
    (stock.remaining_stock, stock.REMAINING_STOCK_SQL),
    (stock.latest_inventory_as_of, stock.LATEST_INVENTORY_AS_OF_SQL),
    (stock.first_post_expiry_snapshot, stock.FIRST_POST_EXPIRY_SNAPSHOT_SQL),
    (stock.stock_waste, stock.STOCK_WASTE_SQL),
    (stock.waste_by_type_month, stock.WASTE_BY_TYPE_MONTH_SQL),
    (stock.waste_by_branch_month, stock.WASTE_BY_BRANCH_MONTH_SQL),
    (stock.avg_shelf_life, stock.AVG_SHELF_LIFE_SQL),
    (stock.duration_to_expiry, stock.DURATION_TO_EXPIRY_SQL),
    (stock.sellable_inventory, stock.SELLABLE_INVENTORY_SQL),
    (stock.sellable_shipments, stock.SELLABLE_SHIPMENTS_SQL),
    (stock.priced_stock, stock.PRICED_STOCK_SQL),
    (stock.union_inventory_snapshots, stock.UNION_INVENTORY_SNAPSHOTS_SQL),
]
CASES += [(getattr(conformed, n), getattr(conformed, n.upper() + "_SQL")) for n in conformed.SQL_CHECKED]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    import os
    from tests.conftest import data_root
    source = os.path.join(data_root(), folder)
    assert_same(job(spark, source), duck(source), sql, job.__name__)

from shelfwise.plans import graph as graph_plans

GRAPH = [(getattr(graph_plans, n), getattr(graph_plans, n.upper() + "_SQL")) for n in graph_plans.SQL_CHECKED]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", GRAPH, ids=[f.__name__ for f, _ in GRAPH])
def test_graph_job_matches_sql(spark, job, sql, folder):
    import os
    from tests.conftest import data_root
    source = os.path.join(data_root(), folder)
    assert_same(job(spark, source), duck(source), sql, job.__name__)

from shelfwise.plans import weather as weather_plans

WEATHER = [(getattr(weather_plans, n), getattr(weather_plans, n.upper() + "_SQL"))
           for n in weather_plans.SQL_CHECKED]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", WEATHER, ids=[f.__name__ for f, _ in WEATHER])
def test_weather_job_matches_sql(spark, job, sql, folder):
    import os
    from tests.conftest import data_root
    source = os.path.join(data_root(), folder)
    assert_same(job(spark, source), duck(source), sql, job.__name__)
