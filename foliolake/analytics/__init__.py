"""Analytics on the daily portfolios: composition, membership, trends, risk and relations."""
