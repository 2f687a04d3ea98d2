"""Business settings shared by all jobs. The defaults describe a fictional lab."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Product:
    """A test kit that is sold to accounts."""

    name: str
    title: str
    sku: str
    barcode: str
    list_price: Decimal


@dataclass(frozen=True)
class ProductOptions:
    """Storefront options applied when publishing products and their variants."""

    status: str = "active"
    published: bool = False
    body_html: str = ""
    taxable: bool = True
    fulfillment_service: str = "manual"


@dataclass(frozen=True)
class Form:
    """An order form. On a tiered form, one answer can upgrade the product."""

    form_id: str
    product: str
    upgrade: str | None = None
    upgrade_word: str = "plus"


@dataclass(frozen=True)
class Address:
    """The fixed postal address used on every order, since clinics already stock the kits."""

    address1: str = "1 Example Way"
    phone: str = "555-0100"
    city: str = "Sampleton"
    province: str = "Oregon"
    country: str = "US"
    zip: str = "00000"


@dataclass(frozen=True)
class Settings:
    """Deployment-specific configuration, excluding paths and credentials."""

    stores: tuple[str, ...] = ("dev", "beta", "prd")
    test_store: str = "dev"
    products: tuple[Product, ...] = (
        Product("standard", "Standard Kit", "SKU-standard", "0001", Decimal("89.00")),
        Product(
            "panel_basic",
            "Basic Panel Kit",
            "SKU-panel_basic",
            "0002",
            Decimal("599.00"),
        ),
        Product(
            "panel_plus", "Plus Panel Kit", "SKU-panel_plus", "0003", Decimal("699.00")
        ),
    )
    product_options: ProductOptions = ProductOptions()
    sku_prefix: str = "SKU-"
    vendor: str = "Example Lab"
    listing_tag: str = "b2b"
    audience_tag: str = "imaging_centers"
    forms: tuple[Form, ...] = (
        Form("700100", "standard"),
        Form("700200", "panel_basic", upgrade="panel_plus"),
    )
    live_statuses: tuple[str, ...] = ("ACTIVE", "ARCHIVED", "CUSTOM")
    submission_lookback_days: int = 30
    order_lookback_days: int = 60
    match_scorer: str = "levenshtein"
    match_threshold: int = 90
    marketplace_account: str = "Marketplace Direct"
    marketplace_product: str = "standard"
    address: Address = Address()

    @property
    def product_names(self) -> list[str]:
        return [product.name for product in self.products]

    @property
    def form_ids(self) -> list[str]:
        return [form.form_id for form in self.forms]

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using defaults for missing keys."""
        overrides = json.loads(text, parse_float=Decimal)
        for name, record_cls in (("products", Product), ("forms", Form)):
            if name in overrides:
                overrides[name] = [record_cls(**fields) for fields in overrides[name]]
        for name, record_cls in (
            ("address", Address),
            ("product_options", ProductOptions),
        ):
            if name in overrides:
                overrides[name] = record_cls(**overrides[name])
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )


DEFAULTS = Settings()
