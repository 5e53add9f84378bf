"""DuckDB reference queries that define the expected results of the scraped post reports."""

from tillstar.plans.reports.sql import PAID_LINES_CTE

_POSTS_CTE = r"""
dated AS (
    SELECT *, try_cast(created AS DATE) AS posted_on FROM scraped_posts
    WHERE regexp_full_match(created, '\d{4}-\d\d-\d\d') AND posted_on >= '0001-01-01'),
posts AS (SELECT DISTINCT influencer, caption, posted_on FROM dated)"""

SEARCH_POSTS = f"""
WITH {_POSTS_CTE}
SELECT DISTINCT sighting_id, posted_on, influencer, caption FROM dated
WHERE year(posted_on) = 2024 AND contains(lower(caption), 'velquo')
"""

RESOLVE_POST_DATES = r"""
WITH parts AS (
    SELECT DISTINCT sighting_id, created, captured_at, string_split(created, ' ') AS words,
           try_cast(regexp_extract(created, '^(\d{1,4})(m|h|d| นาที| ชม\.| วัน)$', 1) AS INT) AS age,
           list_position(['มกราคม', 'กุมภาพันธ์', 'มีนาคม', 'เมษายน', 'พฤษภาคม', 'มิถุนายน', 'กรกฎาคม', 'สิงหาคม',
                          'กันยายน', 'ตุลาคม', 'พฤศจิกายน', 'ธันวาคม'], words[2]) AS thai_month,
           try_strptime(created, '%d %B %Y')::DATE AS english
    FROM scraped_posts),
days AS (
    SELECT *, CASE
        WHEN regexp_full_match(created, '\d{4}-\d\d-\d\d') THEN try_cast(created AS DATE)
        WHEN age IS NOT NULL THEN (captured_at - to_minutes(age * CASE
            WHEN regexp_matches(created, 'm|นาที') THEN 1
            WHEN regexp_matches(created, 'h|ชม') THEN 60 ELSE 1440 END))::DATE
        WHEN NOT regexp_full_match(created, '\d\d? [^ ]+ \d{4}') THEN NULL
        WHEN monthname(english) = words[2] THEN english
        ELSE try(make_date(words[3]::INT - 543, thai_month, words[1]::INT)) END AS day
    FROM parts)
SELECT sighting_id, created,
       CASE WHEN age IS NOT NULL THEN 'relative' WHEN year(day) > 0 THEN 'absolute' ELSE 'unknown' END AS label_kind,
       if(year(day) > 0, day, NULL) AS posted_on
FROM days
"""

RESTORE_CUT_CAPTIONS = """
WITH seen AS (SELECT DISTINCT *, regexp_replace(caption, '… (See more|ดูเพิ่มเติม)$', '') AS stem FROM scraped_posts)
SELECT cut.sighting_id, whole.sighting_id AS source_id, whole.caption AS full_caption
FROM (FROM seen WHERE stem <> caption) cut LEFT JOIN (FROM seen WHERE stem = caption) whole
    ON cut.influencer = whole.influencer AND starts_with(whole.caption, cut.stem) AND whole.caption <> cut.stem
QUALIFY row_number() OVER (
    PARTITION BY cut.sighting_id ORDER BY abs(epoch_us(cut.captured_at) - epoch_us(whole.captured_at)), source_id) = 1
"""

HASHTAG_TRENDS = rf"""
WITH {_POSTS_CTE},
uses AS (
    SELECT date_trunc('month', posted_on)::DATE AS post_month,
           unnest(list_distinct([lower(tag) FOR tag IN regexp_extract_all(caption, '#([\pL\pM\p{{Nd}}_]+)', 1)]))
               AS hashtag
    FROM posts),
months AS (SELECT post_month, hashtag, count(*) AS posts FROM uses GROUP BY ALL)
SELECT m.post_month, (row_number() OVER (PARTITION BY m.post_month ORDER BY m.posts DESC, m.hashtag))::INT AS position,
       m.hashtag, m.posts, coalesce(p.posts, 0) AS previous_posts
FROM months m LEFT JOIN months p ON m.hashtag = p.hashtag AND m.post_month = p.post_month + INTERVAL 1 MONTH
QUALIFY position <= 20
"""

INFLUENCER_ACTIVITY = f"""
WITH {_POSTS_CTE}
SELECT *, rank() OVER (ORDER BY keyword_posts DESC) AS keyword_rank FROM (
    SELECT influencer, count(*) AS posts, count(*) FILTER (contains(lower(caption), 'velquo')) AS keyword_posts,
           min(posted_on) AS first_post, max(posted_on) AS last_post,
           count(DISTINCT date_trunc('month', posted_on)) AS active_months
    FROM posts WHERE influencer <> '' GROUP BY influencer)
"""

BRAND_BUZZ_AND_SALES = f"""
WITH {_POSTS_CTE}, {PAID_LINES_CTE},
branded AS (FROM stored_skus WHERE sku_brand <> ''),
events AS (
    SELECT sku_brand, posted_on AS day, caption, influencer
    FROM posts JOIN (SELECT DISTINCT sku_brand FROM branded) ON contains(lower(caption), lower(sku_brand))
    UNION ALL BY NAME SELECT sku_brand, order_date AS day, sales FROM paid JOIN branded USING (sku_id))
SELECT sku_brand, date_trunc('week', day)::DATE AS week_start, count(caption) AS posts,
       count(DISTINCT nullif(influencer, '')) AS influencers, coalesce(sum(sales), 0)::BIGINT AS gross_sales
FROM events WHERE day IS NOT NULL GROUP BY ALL
"""

POST_SALES_LIFT = f"""
WITH {_POSTS_CTE}, {PAID_LINES_CTE},
tokens AS (SELECT posted_on, unnest(list_distinct(regexp_extract_all(caption, '[A-Za-z0-9-]+'))) AS sku_id FROM posts),
named AS (SELECT sku_id, posted_on, count(*) AS posts FROM tokens JOIN stored_skus USING (sku_id) GROUP BY ALL)
SELECT *, units_after / nullif(units_before, 0) AS lift FROM (
    SELECT sku_id, posted_on, posts,
           coalesce(sum(quantity) FILTER (order_date - posted_on BETWEEN -7 AND -1), 0)::BIGINT AS units_before,
           coalesce(sum(quantity) FILTER (order_date - posted_on BETWEEN 0 AND 6), 0)::BIGINT AS units_after
    FROM named LEFT JOIN paid USING (sku_id) GROUP BY ALL)
"""
