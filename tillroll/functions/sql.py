"""DuckDB SQL versions of the parsing rules, used by the jobs' ``sql`` modules."""

from tillroll.schema import SALE_COLUMNS_BY_NAME


def parse_as(expr: str, sql_type: str) -> str:
    if sql_type == "date":
        is_well_formed = (
            f"regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')"
        )
        parsed_date = f"try_strptime({expr}, '%m/%d/%Y')::DATE"
        return f"(CASE WHEN {is_well_formed} AND right({expr}, 4) <> '0000' THEN {parsed_date} END)"
    fraction_pattern = "([.][0-9]+)?" if sql_type.startswith("decimal") else ""
    is_well_formed = f"regexp_full_match({expr}, ' *[+-]?[0-9]+{fraction_pattern} *')"
    return f"(CASE WHEN {is_well_formed} THEN try_cast(trim({expr}) AS {sql_type}) END)"


def cast_to_declared_type(name: str) -> str:
    column = SALE_COLUMNS_BY_NAME[name]
    if not column.is_text:
        return parse_as(name, column.type)
    return f"left({name}, {column.length})" if column.length else name


def normalize_text(name: str) -> str:
    return f"nullif(lower(trim({name}, ' ')), '')"


def format_columns(names, template: str = "{}", separator: str = ", ") -> str:
    """Apply ``template`` to each column name and join the results with ``separator``."""
    return separator.join(template.replace("{}", name) for name in names)


PARSED_SALE_DATE = cast_to_declared_type("sale_date")
DATED_FACTS = (
    "(FROM fact_sales JOIN dim_date USING (date_id) WHERE full_date IS NOT NULL)"
)
