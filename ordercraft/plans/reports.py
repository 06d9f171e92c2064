"""Report jobs: each reads the raw tables of ``folder`` and returns one report DataFrame.

Nothing is stored; every function is ``(spark, folder) -> DataFrame`` and lazy.
``tables`` may supply staged inputs instead (cleaned lines and trips stored once),
which the operators take as they are instead of parsing raw text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators import approx, delivery, kitchen, orders, prepare, pricing, quality, recipes, reports, sessions
from ordercraft.operators import ratings as rating_ops
from ordercraft.sources import Tables
from ordercraft.sources.schemas import SCHEMAS

ANCHOR = "2021-01-01"
FORECAST_DAYS = ("2023-10-01", "2023-12-31")


def _t(spark: SparkSession, folder: str, tables: Tables | None = None) -> Tables:
    return tables if tables is not None else Tables(spark, folder)


# Preparation

def clean_lines(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return prepare.clean_lines(_t(spark, folder, tables).order_lines)


def clean_trips(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return prepare.clean_trips(_t(spark, folder, tables).trips)


def delivered_trips(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return prepare.delivered_trips(_t(spark, folder, tables).trips)


def with_record_id(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return prepare.with_record_id(_t(spark, folder, tables).order_lines)


def normalize_names(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return prepare.normalize_names(t.products, t.components)


def explode_recipes(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return prepare.explode_recipes(_t(spark, folder, tables).recipes)


def explode_extras(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return prepare.explode_extras(prepare.numbered(_t(spark, folder, tables).order_lines))


def explode_exclusions(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return prepare.explode_exclusions(prepare.numbered(_t(spark, folder, tables).order_lines))


def recipe_components(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return prepare.recipe_components(t.recipes, t.components)


# Order metrics

def item_count(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.item_count(_t(spark, folder, tables).order_lines)


def customer_count(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.customer_count(_t(spark, folder, tables).order_lines)


def order_count(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.order_count(_t(spark, folder, tables).order_lines)


def order_count_total(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.order_count(_t(spark, folder, tables).order_lines, by=None)


def deliveries_by_courier(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.deliveries_by_courier(_t(spark, folder, tables).trips)


def delivered_by_product(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return orders.delivered_by_product(t.order_lines, t.trips, t.products)


def customer_product_mix(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return orders.customer_product_mix(t.order_lines, t.trips, t.products)


def customer_product_mix_ordered(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return orders.customer_product_mix(t.order_lines, None, t.products)


def largest_orders(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return orders.largest_orders(t.order_lines, t.trips)


def change_split(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return orders.change_split(t.order_lines, t.trips)


def change_split_raw_flags(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return orders.change_split(t.order_lines, t.trips, raw_flags=True)


def both_changes(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return orders.both_changes(t.order_lines, t.trips)


def both_changes_total(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return orders.both_changes(t.order_lines, t.trips, by=None)


def volume_by_hour(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.volume_by_hour(_t(spark, folder, tables).order_lines)


def volume_by_weekday(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.volume_by_weekday(_t(spark, folder, tables).order_lines)


def volume_by_weekday_shifted(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.volume_by_weekday(_t(spark, folder, tables).order_lines, shift_days=2)


def volume_by_weekday_orders(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.volume_by_weekday(_t(spark, folder, tables).order_lines, unit="order")


def weekday_hour_volume(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return orders.weekday_hour_volume(_t(spark, folder, tables).order_lines)


# Delivery performance

def signups_by_week(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.signups_by_week(_t(spark, folder, tables).couriers)


def signups_by_week_anchored(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.signups_by_week(_t(spark, folder, tables).couriers, anchor=ANCHOR)


def pickup_lead_by_courier(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return delivery.pickup_lead_by_courier(t.order_lines, t.trips)


def pickup_lead_by_courier_exact(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return delivery.pickup_lead_by_courier(t.order_lines, t.trips, exact=True)


def pickup_lead_by_courier_per_order(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return delivery.pickup_lead_by_courier(t.order_lines, t.trips, unit="order")


def prep_time_by_order_size(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return delivery.prep_time_by_order_size(t.order_lines, t.trips)


def prep_time_by_order_size_per_order(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return delivery.prep_time_by_order_size(t.order_lines, t.trips, unit="order")


def prep_time_by_order_size_exact(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return delivery.prep_time_by_order_size(t.order_lines, t.trips, exact=True)


def distance_by_customer(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return delivery.distance_by_customer(t.order_lines, t.trips)


def distance_by_customer_per_order(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return delivery.distance_by_customer(t.order_lines, t.trips, unit="order")


def duration_range(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.duration_range(_t(spark, folder, tables).trips)


def duration_range_text(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.duration_range(_t(spark, folder, tables).trips, compare="text")


def trip_speed(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.trip_speed(_t(spark, folder, tables).trips)


def trip_speed_exact(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.trip_speed(_t(spark, folder, tables).trips, exact=True)


def late_delivery_rate(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return delivery.late_delivery_rate(t.order_lines, t.trips, t.delivery_quotes)


def courier_utilization(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return sessions.courier_utilization(prepare.delivered_trip_rows(_t(spark, folder, tables).trips))


def kitchen_load_by_hour(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return kitchen.kitchen_load_by_hour(t.order_lines, t.trips)


def success_rate(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.success_rate(_t(spark, folder, tables).trips)


def success_rate_exact(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.success_rate(_t(spark, folder, tables).trips, exact=True)


def courier_weekly_pay(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.courier_weekly_pay(_t(spark, folder, tables).trips)


def cancellations_by_reason(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return delivery.cancellations_by_reason(_t(spark, folder, tables).trips)


# Recipes and ingredients

def standard_components(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.standard_components(t.recipes, t.components, t.products)


def extra_frequency(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.extra_frequency(t.order_lines, t.components)


def exclusion_frequency(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.exclusion_frequency(t.order_lines, t.components)


def top_extra(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.extra_frequency(t.order_lines, t.components, top=True)


def top_exclusion(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.exclusion_frequency(t.order_lines, t.components, top=True)


def line_labels(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.line_labels(t.order_lines, t.products, t.components)


def line_labels_menu(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.line_labels(t.order_lines, t.products, t.components, style="menu")


def line_components(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.line_components(t.order_lines, t.products, t.recipes, t.components)


def line_components_menu(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.line_components(t.order_lines, t.products, t.recipes, t.components,
                                   style="menu")


def component_usage(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.component_usage(t.order_lines, t.recipes, t.components)


def component_usage_net(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.component_usage(t.order_lines, t.recipes, t.components, rule="net")


def component_usage_delivered(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.component_usage(t.order_lines, t.recipes, t.components, trips=t.trips)


def ingredient_demand_by_day(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return recipes.component_usage(t.order_lines, t.recipes, t.components, by_day=True)


def ingredient_demand_forecast(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Demand of each component on every day of the coming quarter."""
    return recipes.demand_forecast(ingredient_demand_by_day(spark, folder, tables), *FORECAST_DAYS)


# Pricing and ratings

def revenue(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.revenue(t.order_lines, t.trips, t.products, t.prices)


def revenue_total(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.revenue_total(t.order_lines, t.trips, t.products, t.prices)


def revenue_with_extras(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.revenue_with_extras(t.order_lines, t.trips, t.products, t.prices)


def revenue_with_extras_delivered(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.revenue_with_extras(t.order_lines, t.trips, t.products, t.prices, extras_scope="delivered")


def net_revenue(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.net_revenue(t.order_lines, t.trips, t.prices)


def order_profit(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.order_profit(t.order_lines, t.trips, t.prices)


def product_daily_sales(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.product_daily_sales(t.order_lines, t.trips, t.prices)


def customer_invoices(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.customer_invoices(t.order_lines, t.trips, t.prices, t.component_costs)


def menu_margin(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.menu_margin(t.order_lines, t.trips, t.products, t.prices, t.recipes, t.component_costs)


def monthly_profit_and_loss(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return pricing.monthly_profit_and_loss(t.order_lines, t.trips, t.prices, t.recipes, t.component_costs)


def review_words(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return rating_ops.review_words(_t(spark, folder, tables).ratings)


def delivery_report(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return rating_ops.delivery_report(t.ratings, t.order_lines, t.trips)


def delivery_report_minute_field(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return rating_ops.delivery_report(t.ratings, t.order_lines, t.trips, lead="minute_field")


# Profiles, quality and estimates

def customer_summary(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return reports.customer_summary(t.order_lines, t.trips, t.prices)


def courier_scorecard(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return reports.courier_scorecard(t.couriers, t.trips, t.ratings)


def prep_time_correlation(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return reports.prep_time_correlation(t.order_lines, t.trips)


def order_funnel(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return reports.order_funnel(t.order_lines, t.trips, t.ratings)


def customer_retention_30d(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return reports.customer_retention_30d(_t(spark, folder, tables).order_lines)


def product_pair_counts(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return reports.product_pair_counts(_t(spark, folder, tables).order_lines)


def raw_quality_report(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return quality.raw_quality_report(t.order_lines, t.trips)


def broken_references(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return quality.broken_references({name: getattr(t, name) for name in SCHEMAS})


def approx_customer_count(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return approx.approx_customer_count(_t(spark, folder, tables).order_lines)


def approx_lead_percentiles(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    t = _t(spark, folder, tables)
    return approx.approx_lead_percentiles(t.order_lines, t.trips)


def approx_top_customers(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    return approx.approx_top_customers(_t(spark, folder, tables).order_lines)
