"""Schemas and column roles for the tables that the queries read."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators.statistics import Statistics
from foldsmith.plans.prepare import clean_table, prepare_table
from foldsmith.stage import Roles

_FIRM_RATIOS = """
    roa_before_tax roa_after_tax return_on_equity gross_margin realized_gross_margin operating_margin net_margin
    earnings_per_share book_value_per_share retained_to_assets tax_rate research_to_sales expense_to_sales debt_ratio
    equity_ratio debt_to_equity borrowing_dependency short_debt_share long_debt_to_assets interest_rate interest_cover
    contingent_to_equity current_ratio quick_ratio cash_to_assets working_capital_to_assets current_to_total_assets
    cash_to_short_debt inventory_to_current asset_turnover receivable_turnover collection_days inventory_turnover
    fixed_asset_turnover equity_turnover revenue_per_employee sales_growth profit_growth asset_growth equity_growth
    cash_flow_index cash_flow_to_assets cash_flow_to_debt cash_reinvestment dividend_payout other_income_share
""".split()
_HOME_NUMERIC_COLUMNS = """
    lot_area lot_frontage quality_grade condition_grade year_built year_remodeled veneer_area basement_area
    basement_finished_area first_floor_area second_floor_area living_area full_baths half_baths bedrooms total_rooms
    fireplaces garage_cars garage_area garage_year deck_area pool_area month_sold year_sold
""".split()
_HOME_DECIMAL_COLUMNS = "lot_frontage veneer_area basement_area basement_finished_area garage_area pool_area".split()
_HOME_CATEGORICAL_COLUMNS = """
    neighborhood street builder zoning dwelling_kind roof_style siding foundation heating central_air kitchen_grade
    fireplace_grade garage_kind fence alley sale_terms utilities remarks
""".split()

CLASS_SCORES_SCHEMA = (
    "score_id bigint, study_id bigint, model string, fold int, phase string, case_id bigint, label int, "
    "prediction int, score double, margin double, scored_at timestamp"
)
FOLD_RESULTS_SCHEMA = (
    "entry_id bigint, run_id bigint, model string, selector string, fold int, logged_at timestamp, n_selected int, "
    "accuracy double, type1_error double, type2_error double, rmse double, mae double, r2 double, "
    "log_rmse double, log_mae double, approx_rmse double, error_text string"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class ScoringTable:
    """A table of new rows to score. Rows that share an id are redelivered duplicates."""

    table: str
    id: str
    time: str


@dataclass(frozen=True)
class Dataset:
    """A labelled table with its feature types, the features excluded from modelling, and its scoring table."""

    table: str
    roles: Roles
    types: Mapping[str, str]
    drop: tuple[str, ...]
    arrivals: ScoringTable

    @property
    def features(self) -> list[str]:
        return list(self.types)

    @property
    def modelled(self) -> list[str]:
        return [name for name in self.types if name not in self.drop]

    @property
    def arrivals_schema(self) -> str:
        features_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in self.types.items()
        )
        return (
            f"{self.arrivals.id} bigint, {self.arrivals.time} timestamp, {features_ddl}"
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.table)

    def read_arrivals(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.arrivals.table).select(
            self.arrivals.id, *self.features
        )

    def statistics(
        self, spark: SparkSession, data_dir: str, shape: bool = False
    ) -> Statistics:
        df = self.read(spark, data_dir)
        return Statistics(df, self.roles.numeric(df), shape)

    def cleaned(
        self, spark: SparkSession, data_dir: str, log_target: bool = False
    ) -> DataFrame:
        return clean_table(
            spark, self.read(spark, data_dir), self.roles, self.drop, log_target
        ).table

    def standardised(
        self, spark: SparkSession, data_dir: str, log_target: bool = False
    ) -> DataFrame:
        df = self.read(spark, data_dir)
        return prepare_table(
            spark,
            df,
            self.roles,
            self.drop,
            log_target=log_target,
            remove_outliers=False,
        ).table


FIRMS = Dataset(
    table="firms",
    roles=Roles(target="bankrupt", ignored=("industry",)),
    types=dict.fromkeys(_FIRM_RATIOS, "double")
    | dict.fromkeys(("liability_flag", "net_income_flag"), "int"),
    drop=("net_income_flag",),
    arrivals=ScoringTable("firm_filings", "filing_id", "filed_at"),
)
HOMES = Dataset(
    table="homes",
    roles=Roles(target="price"),
    types={
        name: "double" if name in _HOME_DECIMAL_COLUMNS else "bigint"
        for name in _HOME_NUMERIC_COLUMNS
    }
    | dict.fromkeys(_HOME_CATEGORICAL_COLUMNS, "string"),
    drop=("utilities",),
    arrivals=ScoringTable("home_listings", "listing_id", "listed_at"),
)


def conform_to_schema(
    df: DataFrame, leading_cols: list[str], feature_types: Mapping[str, str]
) -> DataFrame:
    """Cast a result to a fixed schema, adding null columns for features dropped during preprocessing."""
    source_exprs = {
        name: name if name in df.columns else "NULL" for name in feature_types
    }
    cast_exprs = (
        f"CAST({source_exprs[name]} AS {dtype}) AS {name}"
        for name, dtype in feature_types.items()
    )
    return df.selectExpr(*leading_cols, *cast_exprs)
