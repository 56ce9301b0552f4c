"""A small labelled dataset for bootstrapping the URL classifier until real labels are available.

The URLs are synthetic and use reserved example domains. Some are blocked because of their host and some only
because of their path, and several allowed URLs are hard negatives that resemble blocked ones.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Gambling, adult, advertising, spam, pharmacy, piracy and phishing sites, and similar sections of benign sites.
BLOCKED_SITES = """
    royal-casino casino-bonus livecasino lucky-slots slots-jackpot jackpot-win poker-cash online-poker sure-bets
    bets-bonus betting-tips adult-cams adult-dating hot-adult xxx-videos xxx-cams free-porn porn-tube popup-ads
    ads-click click-tracker ad-tracking pixel-track link-farm spam-links bulk-spam seo-spam cheap-pills diet-pills
    pills-no-rx warez-crack crack-keygen free-warez verify-login login-verify-account free-prize claim-prize
""".split()
BLOCKED_SECTIONS = """
    casino-bonus online-casino/slots poker-bets xxx/videos adult/porn cheap-pills buy-pills/no-rx warez/keygen
    crack-download ads/click verify-account/login claim-prize
""".split()

# Benign sites and sections.
ALLOWED_SITES = """
    city-news daily-news world-report public-library library-archive open-archive science-journal health-journal
    state-university school-portal history-museum art-museum recipe-book garden-notes travel-guide study-guide
    weather-service rail-service sports-club chess-club music-review book-review developer-docs project-wiki
    family-farm free-software winter-roads alphabets essex-council soundtracks reading-threads casa-verde
    community-forum photo-gallery language-course town-hall math-help film-society bird-watch north-clinic
    acme kestrel orion meridian thornton brightwater lindenhof bellevue almeida northwind harbour juniper
""".split()
ALLOWED_SECTIONS = """
    news/local articles about contact docs/install wiki/history recipes events forum/thread blog/archive products
    downloads account/settings videos/lectures en de es fr
""".split()

_PREFIXES = ("", "www.", "m.", "blog.")
_DOMAINS = ("example.com", "example.net", "example.org")
_PAGES_PER_SITE = 5


def build_labelled_urls(spark: SparkSession) -> DataFrame:
    """Build a few ``url`` and ``blocked`` rows per ``site``, including one blocked page for each allowed site.

    Prefixes, domains and allowed sections are assigned round-robin across all sites to avoid label leakage.
    """
    allowed_sections = itertools.cycle(ALLOWED_SECTIONS)
    blocked_sections = itertools.cycle(BLOCKED_SECTIONS)
    sites = (BLOCKED_SITES + ALLOWED_SITES) * _PAGES_PER_SITE
    pages = [
        (site, next(allowed_sections), site in BLOCKED_SITES) for site in sorted(sites)
    ]
    pages += [(site, next(blocked_sections), True) for site in ALLOWED_SITES]
    url_parts = zip(pages, itertools.cycle(_PREFIXES), itertools.cycle(_DOMAINS))
    rows = [
        {
            "site": site,
            "url": f"https://{prefix}{site}.{domain}/{section}/",
            "blocked": blocked,
        }
        for (site, section, blocked), prefix, domain in url_parts
    ]
    rows_array = from_json(
        lit(json.dumps(rows)),
        "array<struct<site: string, url: string, blocked: boolean>>",
    )
    return spark.range(1).select(inline(rows_array))
