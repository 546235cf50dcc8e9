"""DuckDB reference SQL of the jobs whose result plain SQL can state.

Each ``.sql`` file sits beside the module that implements its job and is
named after the job.  The SQL reads the input tables as views named after
the tables (``captures``, ``shops``, ``stored_products`` ...).
"""

from __future__ import annotations

from importlib import resources

SQL_FILES = {
    "latest_captures": ("shelfline.sources", "sql/latest_captures.sql"),
    "seed_requests": ("shelfline.sources", "sql/seed_requests.sql"),
    "read_seed_list": ("shelfline.sources", "sql/read_seed_list.sql"),
    "dedupe_stored_products": ("shelfline.operators", "sql/dedupe_stored_products.sql"),
    "url_collisions_ci": ("shelfline.operators", "sql/url_collisions_ci.sql"),
    "missing_images": ("shelfline.operators", "sql/missing_images.sql"),
    "broken_images": ("shelfline.operators", "sql/broken_images.sql"),
    "normalize_prices": ("shelfline.operators", "sql/normalize_prices.sql"),
    "pick_price_tokens": ("shelfline.operators", "sql/pick_price_tokens.sql"),
    "unmatched_price_updates": ("shelfline.operators", "sql/unmatched_price_updates.sql"),
    "filter_domains": ("shelfline.operators", "sql/filter_domains.sql"),
    "spec_pairs_from_json": ("shelfline.operators", "sql/spec_pairs_from_json.sql"),
    "specs_from_highlights": ("shelfline.operators", "sql/specs_from_highlights.sql"),
    "section_links": ("shelfline.operators", "sql/section_links.sql"),
    "menu_leaf_links": ("shelfline.operators", "sql/menu_leaf_links.sql"),
    "apply_sale_prices": ("shelfline.operators", "sql/apply_sale_prices.sql"),
    "next_page_by_counter": ("shelfline.operators", "sql/next_page_by_counter.sql"),
    "listing_completeness": ("shelfline.operators", "sql/listing_completeness.sql"),
    "price_changes": ("shelfline.operators", "sql/price_changes.sql"),
    "inflated_old_prices": ("shelfline.operators", "sql/inflated_old_prices.sql"),
    "catalog_changes": ("shelfline.operators", "sql/catalog_changes.sql"),
    "shop_price_index": ("shelfline.operators", "sql/shop_price_index.sql"),
    "compare_shop_prices": ("shelfline.operators", "sql/compare_shop_prices.sql"),
}


def read_sql(name: str) -> str:
    package, rel = SQL_FILES[name]
    return resources.files(package).joinpath(rel).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {name: read_sql(name) for name in SQL_FILES}
