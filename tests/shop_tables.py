"""A small tables folder built by the tests, with made-up shop pages and odd rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 5, tzinfo=UTC)

SHOPS = [
    ("dukan", "search_json", "https://www.dukan.example.com/", "https://api.dukan.example.com",
     "https://img.dukan-cdn.example.net", ["en-sa"], 50, True),
    ("wahat", "feed_json", "https://www.wahat.example.com/", "https://api.wahat.example.com",
     "https://img.wahat-cdn.example.net", ["en-sa"], 40, False),
    ("sawaq", "data_attrs", "https://www.sawaq.example.com/", "https://api.sawaq.example.com",
     "https://img.sawaq-cdn.example.net", ["en-sa"], 30, False),
    ("burj", "microdata", "https://www.burj.example.com/", "https://api.burj.example.com",
     "https://img.burj-cdn.example.net", ["en-sa"], 24, False),
    ("manar", "tracking_attrs", "https://www.manar.example.com/", "https://api.manar.example.com",
     "https://img.manar-cdn.example.net", ["en-sa"], 2, False),
    ("rayyan", "mixed_listing", "https://www.rayyan.example.com/", "https://api.rayyan.example.com",
     "https://img.rayyan-cdn.example.net", ["en-sa"], 30, True),
]


def rid(site, locale, method, url, body):
    return hashlib.sha256("\x1f".join([site, locale or "", method, url, body or ""]).encode()).hexdigest()


def capture(n, site, url, body, status=200, method="GET", req_body=None, referer=None, locale="en-sa",
            content=None):
    return {
        "capture_id": n, "request_id": rid(site, locale, method, url, req_body), "site": site, "locale": locale,
        "method": method, "url": url, "request_body": req_body, "referer": referer, "status": status,
        "content_type": "text/html", "final_url": url if status == 200 else None, "body": body,
        "content": content, "fetched_at": T0 + dt.timedelta(minutes=n), "seq": 1000 + n,
    }


SEARCH_URL = "https://api.dukan.example.com/_svc/catalog/api/search"


def search_page(page, hits, nb_pages=2):
    return json.dumps({"type": "catalog", "canonical_url": "en-sa/kitchen/", "nbPages": nb_pages,
                       "search": {"category": ["kitchen"], "limit": 50, "page": page},
                       "breadcrumbs": [{"name": "Kitchen"}, {"name": "Kettles"}], "hits": hits})


def hit(sku, price, sale=None, name="Acme Kettle", brand="Acme"):
    return {"sku": sku, "name": name, "brand": brand, "price": price, "sale_price": sale,
            "image_key": f"k/{sku}", "url": f"acme-{sku.lower()}"}


def captures_rows():
    d = "https://www.dukan.example.com/"
    api = "https://api.dukan.example.com"
    rows = [
        capture(1, "dukan", d + "en-sa/kitchen", search_page(1, [
            hit("SKU1", "100.00", 66.5, name="Acme's Kettle"),
            hit("SKU2", "SAR 1,299.00"),
            hit("SKU3", None),
            hit("SKU4", 49.9, "39.92"),
        ]), referer=d),
        capture(2, "dukan", SEARCH_URL, search_page(2, [hit("SKU1", "90.00")]), method="POST",
                req_body=json.dumps({"category": ["kitchen"], "limit": "50", "page": "2"}), referer=d + "en-sa/kitchen"),
        capture(3, "dukan", api + "/product/SKU1?shippingCountryCode=SA", json.dumps({"product": {
            "sku": "SKU1", "specifications": [{"name": "b", "value": "2"}, {"name": "a", "value": "1"},
                                              {"name": "a", "value": "3"}, {"name": "Größe", "value": "groß"}]}})),
        capture(4, "dukan", api + "/product/SKU2?shippingCountryCode=SA", json.dumps({"product": None})),
        capture(5, "dukan", api + "/product/SKU4?shippingCountryCode=SA", json.dumps({"product": {"sku": "SKU4",
                "specifications": []}})),
        # a failure stored after the success must not replace it
        capture(6, "dukan", api + "/product/SKU4?shippingCountryCode=SA", "<html>503</html>", status=503),
    ]
    w = "https://www.wahat.example.com/"
    nav = {"menu": [{"title": "Home", "children": [{"title": "Deals", "children": [
        {"title": "Irons", "url": "/irons-1"}, {"title": "No url", "url": ""}]}, {"title": "Empty", "children": None}]},
        {"title": "Offers"}]}
    rows += [
        capture(10, "wahat", w + "en-sa/d/home",
                f'<html><script>window.nav={json.dumps(nav)};window.cart={{"items":[]}};</script></html>', referer=w),
        capture(11, "wahat", w + "api/feed/v2/u/irons-1", json.dumps({"pages": "2", "search": {"page": "1"}, "data": [
            {"sku": "W1", "name": "Iron's Best", "brand": {"name": "Ferro"}, "price": 1234567.5, "offerPrice": "99,5",
             "discount": "5%", "imageKey": "i1", "link": "iron-w1/p/w1", "highlights": ["A: 1", None, "B: 2"]},
            {"sku": "W2", "name": "Plain", "brand": None, "price": "free", "offerPrice": None, "discount": None,
             "imageKey": "i2", "link": "iron-w2/p/w2", "highlights": None},
        ]})),
    ]
    s = "https://www.sawaq.example.com/"
    listing = ('<html><body><div class="category-products"><ul>'
               '<li data-brand-name="Acme" data-category-name="Kettles" data-ean="E1" data-name=" Acme&#39;s One "'
               ' data-id-winner-unit="9"><a class="itemLink" href="/en-sa/one/i/">One</a>'
               '<div class="img-bucket"><img class="img-size-medium" data-src="https://img/one_L.jpg" src="/lazy.gif">'
               '</div><h6 class="title">One</h6><span class="itemPrice">SAR 1,091.22</span>'
               '<span class="itemOldPrice">1,381.30</span><span class="discount">22% off</span>'
               '<span class="currency-text">SAR</span><a class="quickViewAction" data-id="77">q</a></li>'
               '<li data-name="Two" data-ean="E2"><a class="itemLink" href="https://www.sawaq.example.com/en-sa/two/i/">'
               'Two</a><div class="img-bucket"><img src="https://img/two_S.jpg"></div><span class="itemPrice">free'
               '</span></li></ul></div></body></html>')
    spec = ('<html><body><div id="specs-full"><dl><dt>Water Resistant</dt><dd><i class="fi-check"></i></dd>'
            '<dt> </dt><dd>skipped</dd><dt>Kid`s Safe</dt><dd><i class="fi-x"></i></dd>'
            '<dt>Color</dt><dd> Red </dd></dl></div></body></html>')
    rows += [
        capture(20, "sawaq", s + "en-sa/kettles/l/", listing, referer=s),
        capture(21, "sawaq", s + "en-sa/one/i/", spec),
    ]
    rows.append(dict(rows[-1]))          # an identical repeated row
    rows += html_shop_rows()
    return rows


BURJ_LISTING = "https://www.burj.example.com/en-sa/tablets.html"
MANAR_LISTING = "https://www.manar.example.com/en-sa/kettles"
RAYYAN = "https://www.rayyan.example.com/"


def micro_card(url, name, price, before=None, label=None, qid="31", img="https://img/t.jpg"):
    meta = f'<meta itemprop="price" content="{price}">' if price is not None else ""
    old = f'<span class="beforeprice">{before}</span>' if before else ""
    lab = f'<div class="save-percent-container"><label>{label}</label></div>' if label else ""
    return (f'<div class="product-item col"><span class="front margin-image"><img src="{img}"></span>'
            f'<span class="product-name"><a href="{url}">{name}</a></span>{meta}{old}{lab}'
            f'<button class="button mt-tooltip show-quickview" data-id="{qid}">View</button></div>')


def track_card(url, title, brand, pid, price_html):
    # made-up click-tracking text for the test
    onclick = f"dataLayer.push({{'event':'productClick','brand'   : '{brand}','id'      : '{pid}'}})"
    return (f'<li class="item"><a class="product-image" href="{url}">'
            f'<img id="product-collection-image-{pid}" data-src="https://img/{pid}.jpg"></a>'
            f'<h3 class="product-name"><a title="{title}" onclick="{onclick}">{title}</a></h3>{price_html}</li>')


def box(link, img, now, was, save):
    return (f'<div class="productbox"><a href="javascript:track.productClick(\'{link}\', \'list\')">'
            f'<span class="productimg"><img class="searchlist_img" src="{img}"></span></a>'
            f'<div class="price-now">{now}</div><div class="price-was">{was}</div>'
            f'<div class="saveText"><span>{save}</span></div></div>')


def detail(model, brand, title, crumbs, now, was, save, img, specs):
    crumb = "".join(f'<span><a href="#">{c}</a></span>' for c in crumbs)
    spec = "".join(f'<ul><li class="value">{k}</li><li>:</li><li> {v} </li></ul>' for k, v in specs)
    return (f'<html><body><ul><li class="modelno">{model}</li></ul><div id="pageTitle"><span><span>{brand}</span>'
            f'<span>{title}</span></span></div><div id="siteMapPath">{crumb}</div><div class="newpricebox"><ul>'
            f'<li class="price2">{now}</li><li class="oldprice2">{was}</li></ul></div>'
            f'<div class="saveText"><span>{save}</span></div><img id="mainImagePreview" src="{img}">'
            f'<div id="FullSpec">{spec}</div></body></html>')


def html_shop_rows():
    b = "https://www.burj.example.com/"
    menu = ('<html><body><nav><ul><li class="level0 nav-1 parent parent-sub"><a><span> Computers </span></a><ul>'
            '<li class="level1 groups item"><a><span>Small Appliances</span></a><div class="groups-wrapper"><ul>'
            f'<li class="level2 first"><a href="{b}en-sa/all.html">All</a></li>'
            f'<li class="level2"><a href="{BURJ_LISTING}"> Tablets </a></li></ul></div></li></ul></li></ul></nav>'
            '</body></html>')
    p1 = b + "en-sa/acme-tab-31.html"
    page1 = ('<html><body><div class="products">'
             + micro_card(p1, "Acme Tab's X", "512.250", "SAR 3,192.85", "-24%")
             + micro_card(b + "en-sa/no-price.html", "No Price", None, qid="32")
             + f'</div><a class="next i-next" href="{BURJ_LISTING}?p=2">Next</a></body></html>')
    page2 = ('<html><body><div class="products">' + micro_card(p1, "Acme Tab's X", "400.000", qid="31")
             + '</div></body></html>')
    rows = [capture(30, "burj", b + "en-sa/menu/computers", menu, referer=b),
            capture(31, "burj", BURJ_LISTING, page1, referer=b + "en-sa/menu/computers"),
            capture(32, "burj", BURJ_LISTING + "?p=2", page2, referer=BURJ_LISTING)]

    m = "https://www.manar.example.com/"
    menu = ('<html><body><div id="menu3"><a href="#"> Kitchen </a></div><div id="custommenu"><div id="popup3">'
            f'<a class="menu-desktop__link level1" href="{MANAR_LISTING}"> Kettles </a>'
            '<a class="menu-desktop__link level2" href="#">x</a></div></div></body></html>')
    k1, k2, k3 = (m + f"en-sa/kettle-{i}.html" for i in (1, 2, 3))
    page1 = ('<html><body><ul class="products-grid">'
             + track_card(k1, "Kettle's One", "Acme", "M1", '<span itemprop="price" content="152.60"></span>')
             + track_card(k2, "Kettle Two", "Non Branded", "M2",
                          '<span id="product-price-2"><span>48</span> <span>SR</span></span>'
                          '<span id="old-price-2"><span>60</span></span>'
                          '<span class="gift-summary__icon-amount"><span>Save 20%</span> </span>')
             + '</ul></body></html>')
    # page 2 starts with a card already shown on page 1: it and every later page are cut
    page2 = json.dumps({"listing": '<ul class="products-grid">'
                        + track_card(k1, "Kettle's One", "Acme", "M1", '<span itemprop="price" content="1"></span>')
                        + track_card(k3, "Kettle Three", "Acme", "M3", '<span itemprop="price" content="9"></span>')
                        + "</ul>", "count": 2})
    page3 = json.dumps({"listing": '<ul class="products-grid">'
                        + track_card(m + "en-sa/kettle-4.html", "Kettle Four", "Acme", "M4",
                                     '<span itemprop="price" content="9"></span>') + "</ul>"})
    rows += [capture(40, "manar", m + "en-sa/menu/kitchen", menu, referer=m),
             capture(41, "manar", MANAR_LISTING, page1, referer=m + "en-sa/menu/kitchen"),
             capture(42, "manar", MANAR_LISTING + "?is_ajax=1&p=2&is_scroll=1", page2, referer=MANAR_LISTING),
             capture(43, "manar", MANAR_LISTING + "?is_ajax=1&p=3&is_scroll=1", page3, referer=MANAR_LISTING)]

    r = RAYYAN
    menu = json.dumps({"Categories": [{"Columns": [{"Families": [
        {"Link": "/en/kitchen/products/kettles-100", "SubFamilies": []},
        {"Link": "/en/p/deal-150000", "SubFamilies": None},
        {"Link": "/en/p/promo-160000", "SubFamilies": [{"Link": "/en/c/outlet-50"}]},
        {"Link": "/en/c/clearance-5001"}]}]}]})
    listing_url = r + "en/kitchen/products/CategoryProducts/kettles-100"
    listing = ('<html><body><div class="results">'
               + box("/en/p/kettle-1", "https://img/k1.jpg", "1,299.50 SR", "1,499 SR", "13%")
               + box("/en/p/kettle-2", "", "50 SR", "50 SR", "")
               + "</div></body></html>")
    rows += [
        capture(50, "rayyan", "https://api.rayyan.example.com/menu?lang=en", menu, referer=r),
        capture(51, "rayyan", listing_url, listing, referer="https://api.rayyan.example.com/menu?lang=en"),
        capture(52, "rayyan", r + "en/p/kettle-1", detail(
            "Model No : MX-1 | RA1", "Acme", "Acme Kettle's 1", ["Home", "Kitchen", "Kettles", "Electric"],
            "1,299.50 SR", "1,499 SR", "13%", "https://img/k1_big.jpg", [("Color", "Red"), ("Size", "1 L"),
                                                                          ("Color", "Blue")]), referer=listing_url),
        capture(53, "rayyan", r + "en/p/kettle-2", detail(
            "Model No : MX-2", "Plain", "Plain Kettle", ["Home", "Kitchen"], "50 SR", "", "",
            "https://img/k2_big.jpg", []), referer=listing_url),
        capture(54, "rayyan", r + "en/p/deal-150000", detail(
            "Model No : MX-3", "Deal", "Deal Kettle", ["Home", "Deals"], "free", "", "", "https://img/d.jpg", []),
            referer="https://api.rayyan.example.com/menu?lang=en"),
    ]
    return rows


CAPTURE_SCHEMA = pa.schema([
    ("capture_id", pa.int64()), ("request_id", pa.string()), ("site", pa.string()), ("locale", pa.string()),
    ("method", pa.string()), ("url", pa.string()), ("request_body", pa.string()), ("referer", pa.string()),
    ("status", pa.int32()), ("content_type", pa.string()), ("final_url", pa.string()), ("body", pa.string()),
    ("content", pa.binary()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("seq", pa.int64()),
])

SHOP_SCHEMA = pa.schema([
    ("site", pa.string()), ("layout", pa.string()), ("base_url", pa.string()), ("api_url", pa.string()),
    ("cdn_url", pa.string()), ("currency", pa.string()), ("locales", pa.list_(pa.string())),
    ("page_size", pa.int32()), ("refresh_supported", pa.bool_()), ("added_at", pa.timestamp("us", tz="UTC")),
])


def write_tables(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    shops = [{"site": s, "layout": l, "base_url": b, "api_url": a, "cdn_url": c, "currency": "SAR", "locales": loc,
              "page_size": ps, "refresh_supported": r, "added_at": T0} for s, l, b, a, c, loc, ps, r in SHOPS]
    pq.write_table(pa.Table.from_pylist(shops, schema=SHOP_SCHEMA), os.path.join(folder, "shops.parquet"))
    pq.write_table(pa.Table.from_pylist(captures_rows(), schema=CAPTURE_SCHEMA),
                   os.path.join(folder, "captures.parquet"))
    return folder
