"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``book_texts``, ``catalog_rows``, ...). The tests run
them in DuckDB and compare with the Spark jobs row for row. They are written
for clarity, not speed, and follow the same rules as the library:

* sentence boundaries: DuckDB's regex engine has no look-behind, so the
  count is ``1 + n([.?]WS) - n(\\w.\\w[.?]WS) - n([A-Z][a-z].WS)``; the two
  exceptions can never match the same boundary;
* words: the pieces between single spaces;
* syllables: the Liang vote over substrings of the dot-wrapped word, with the
  exception list and the limits 5 / 2 / 2;
* scores: left-to-right double arithmetic with the constants cast to DOUBLE.
"""

from __future__ import annotations

_WS = r"[ \t\n\x0B\f\r]"

PATTERNS_CTE = r"""
pat_lines AS (
  SELECT DISTINCT regexp_replace(pattern, '^\s+|\s+$', '', 'g') AS line
  FROM hyphen_patterns
),
pat_digits AS (
  SELECT regexp_replace(line, '[0-9]', '', 'g') AS letters,
         length(regexp_replace(substr(line, 1, j - 1), '[0-9]', '', 'g')) AS pos,
         CAST(substr(line, j, 1) AS INTEGER) AS level
  FROM pat_lines, range(1, length(line) + 1) t(j)
  WHERE length(line) > 0 AND NOT starts_with(line, '%')
    AND regexp_matches(substr(line, j, 1), '^[1-9]$')
),
patterns AS (
  SELECT letters, CAST(pos AS INTEGER) AS pos, max(level) AS level FROM pat_digits GROUP BY ALL
)"""

EXCEPTIONS_CTE = r"""
exc_entries AS (
  SELECT lower(regexp_replace(entry, '^\s+|\s+$', '', 'g')) AS hyphenated FROM hyphen_exceptions
),
exceptions AS (
  SELECT replace(hyphenated, '-', '') AS word, max(hyphenated) AS hyphenated
  FROM exc_entries WHERE length(hyphenated) > 0 GROUP BY 1
)"""

# Distinct lower-cased words of at least 5 characters with their break count.
VOCABULARY_CTE = r"""
occurrences AS (
  SELECT path, unnest(string_split(value, ' ')) AS token FROM book_texts
),
vocab AS (
  SELECT DISTINCT lower(token) AS w FROM occurrences WHERE length(lower(token)) >= 5
),
pattern_words AS (
  SELECT w FROM vocab WHERE w NOT IN (SELECT word FROM exceptions)
),
subs AS (
  SELECT w, length(w) AS n, i, substr('.' || w || '.', i, l) AS s
  FROM pattern_words, range(1, length(w) + 3) a(i), range(1, (SELECT max(length(letters)) FROM patterns) + 1) b(l)
  WHERE i + l - 1 <= length(w) + 2
),
gaps AS (
  SELECT w, i + pos - 2 AS k, max(level) AS level
  FROM subs JOIN patterns ON s = letters
  WHERE i + pos - 2 BETWEEN 2 AND n - 2
  GROUP BY ALL
),
breaks AS (
  SELECT w, count(*) FILTER (WHERE level % 2 = 1) AS breaks FROM gaps GROUP BY w
  UNION ALL
  SELECT v.w, length(e.hyphenated) - length(replace(e.hyphenated, '-', '')) AS breaks
  FROM vocab v JOIN exceptions e ON v.w = e.word
)"""

TEXT_COUNTS_CTE = rf"""
text_counts AS (
  SELECT path,
         CAST(1 + len(regexp_extract_all(value, '[.?]{_WS}'))
                - len(regexp_extract_all(value, '\w\.\w[.?]{_WS}'))
                - len(regexp_extract_all(value, '[A-Z][a-z]\.{_WS}')) AS INTEGER) AS sentence_count,
         CAST(length(value) - length(replace(value, ' ', '')) + 1 AS INTEGER) AS word_count
  FROM book_texts
)"""

SCORES_CTE = r"""
extra AS (
  SELECT o.path, sum(b.breaks) AS extra
  FROM occurrences o JOIN breaks b ON lower(o.token) = b.w
  GROUP BY 1
),
file_scores AS (
  SELECT t.path, t.sentence_count, t.word_count,
         CAST(t.word_count + coalesce(e.extra, 0) AS BIGINT) AS syllables_count
  FROM text_counts t LEFT JOIN extra e USING (path)
),
scored AS (
  SELECT path, sentence_count, word_count, syllables_count,
         0.39::DOUBLE * word_count / sentence_count + 11.8::DOUBLE * syllables_count / word_count
           - 15.59::DOUBLE AS grade_level,
         206.835::DOUBLE - word_count::DOUBLE / sentence_count
           - 84.6::DOUBLE * syllables_count / word_count AS reading_ease
  FROM file_scores
)"""

_SCORING = ",".join([PATTERNS_CTE, EXCEPTIONS_CTE, VOCABULARY_CTE, TEXT_COUNTS_CTE, SCORES_CTE])

SCORE_TEXTS_SQL = f"WITH {_SCORING}\nSELECT * FROM scored"

SENTENCE_COUNTS_SQL = f"WITH {TEXT_COUNTS_CTE}\nSELECT path, sentence_count FROM text_counts"

WORD_COUNTS_SQL = f"WITH {TEXT_COUNTS_CTE}\nSELECT path, word_count FROM text_counts"

HYPHEN_PATTERN_TABLE_SQL = f"WITH {PATTERNS_CTE}\nSELECT letters, pos, level FROM patterns"

HYPHEN_EXCEPTION_TABLE_SQL = f"""WITH {EXCEPTIONS_CTE}
SELECT word, hyphenated,
       CAST(length(hyphenated) - length(replace(hyphenated, '-', '')) + 1 AS INTEGER) AS syllables
FROM exceptions"""

SYLLABLES_PER_BOOK_SQL = f"WITH {_SCORING}\nSELECT path, syllables_count FROM scored"

_DIMENSION_CTE = r"""
raw AS (
  SELECT nullif(title, 'None') AS title, nullif(author, 'None') AS author,
         nullif(author_wiki, 'None') AS author_wiki, nullif(language, 'None') AS language,
         nullif(weblink, 'None') AS weblink, nullif(id, 'None') AS id, nullif(_url, 'None') AS _url
  FROM catalog_rows
),
dimension AS (
  SELECT DISTINCT title AS book_title, author, language, id AS book_id, _url AS location
  FROM raw WHERE language = 'en'
),
locs AS (SELECT DISTINCT book_id, location FROM dimension),
choice AS (
  SELECT l.book_id,
         arg_min(l.location, (contains(l.location, '/old/'), l.location)) AS location,
         (SELECT count(*) FROM locs x WHERE x.book_id IS NOT DISTINCT FROM l.book_id) AS files
  FROM locs l WHERE l.location IN (SELECT path FROM book_texts)
  GROUP BY l.book_id
)"""

CATALOG_DIMENSION_SQL = f"WITH {_DIMENSION_CTE}\nSELECT * FROM dimension"

PICK_SCORED_FILE_SQL = f"WITH {_DIMENSION_CTE}\nSELECT book_id, location, CAST(files AS INTEGER) AS files FROM choice"

READING_DIFFICULTY_SQL = f"""WITH {_SCORING}, {_DIMENSION_CTE}
SELECT c.book_id AS id, s.sentence_count, s.word_count, s.syllables_count, s.grade_level, s.reading_ease
FROM choice c JOIN scored s ON s.path = c.location"""

CORPUS_TOTALS_SQL = f"""WITH {_SCORING}, {_DIMENSION_CTE},
rd AS (SELECT s.* FROM choice c JOIN scored s ON s.path = c.location)
SELECT count(*) AS books,
       CAST(coalesce(sum(sentence_count), 0) AS BIGINT) AS sentences,
       CAST(coalesce(sum(word_count), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(syllables_count), 0) AS BIGINT) AS syllables,
       sum(word_count)::DOUBLE / sum(sentence_count)::DOUBLE AS words_per_sentence,
       sum(syllables_count)::DOUBLE / sum(word_count)::DOUBLE AS syllables_per_word
FROM rd"""

GRADE_BAND_COUNTS_SQL = f"""WITH {_SCORING}, {_DIMENSION_CTE},
rd AS (SELECT c.book_id AS id, s.grade_level FROM choice c JOIN scored s ON s.path = c.location)
SELECT CAST(floor(grade_level) AS INTEGER) AS band, count(*) AS books,
       count(*)::DOUBLE / (SELECT count(*) FROM rd) AS share
FROM rd GROUP BY 1"""

DIFFICULTY_PERCENTILES_SQL = f"""WITH {_SCORING}, {_DIMENSION_CTE},
rd AS (SELECT s.grade_level, s.reading_ease FROM choice c JOIN scored s ON s.path = c.location),
ps AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9])::DOUBLE AS p),
n AS (SELECT count(*) AS n FROM rd),
g AS (SELECT grade_level AS v, row_number() OVER (ORDER BY grade_level) AS r FROM rd),
e AS (SELECT reading_ease AS v, row_number() OVER (ORDER BY reading_ease) AS r FROM rd)
SELECT p, (SELECT v FROM g WHERE r = ceil(p * n)) AS grade_level,
          (SELECT v FROM e WHERE r = ceil(p * n)) AS reading_ease
FROM ps, n WHERE n > 0"""

LONG_SENTENCE_BOOKS_SQL = f"""WITH {_SCORING}, {_DIMENSION_CTE}
SELECT c.book_id AS id, s.sentence_count, s.word_count,
       s.word_count::DOUBLE / s.sentence_count::DOUBLE AS words_per_sentence
FROM choice c JOIN scored s ON s.path = c.location
WHERE s.word_count::DOUBLE / s.sentence_count::DOUBLE > 60.0"""

TEXT_FILE_CANDIDATES_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM archive_files)
SELECT path, file_name,
       (NOT contains(file_name, '-') AND regexp_matches(split_part(file_name, '.', 1), '^[0-9]+$')) AS is_candidate,
       CASE WHEN NOT contains(file_name, '-') AND regexp_matches(split_part(file_name, '.', 1), '^[0-9]+$')
            THEN TRY_CAST(split_part(file_name, '.', 1) AS BIGINT) END AS id,
       CASE WHEN strpos(file_name, '.txt') > 0 THEN substr(file_name, 1, strpos(file_name, '.txt') - 1)
            ELSE file_name END AS raw_id
FROM f WHERE contains(file_name, '.txt')"""

FILE_TYPE_SUMMARY_SQL = r"""
WITH f AS (SELECT regexp_extract(path, '[^/]*$') AS n, size_bytes, modified_at FROM archive_files)
SELECT CASE WHEN contains(n, '.txt') AND contains(n, '-') THEN 'text_variant'
            WHEN contains(n, '.txt') THEN 'text'
            WHEN contains(n, '.') THEN lower(regexp_extract(n, '[^.]*$'))
            ELSE '' END AS kind,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes, max(modified_at) AS newest
FROM f GROUP BY 1"""

FETCHED_PER_WEEK_SQL = r"""
SELECT to_timestamp(floor((epoch(fetched_at) - 172800) / 604800) * 604800 + 172800) AS week_start,
       (epoch_us(fetched_at) - epoch_us(modified_at)) > 30 * 86400 * 1000000::BIGINT AS late,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM archive_files WHERE fetched_at IS NOT NULL GROUP BY ALL"""

ORPHAN_CATALOG_FILES_SQL = r"""
SELECT _url, min(id) AS id, count(*) AS rows FROM catalog_rows
WHERE _url IS NOT NULL AND _url NOT IN (SELECT path FROM archive_files)
GROUP BY _url"""

STALE_PUBLISHED_OBJECTS_SQL = r"""
SELECT object_key, './' || substr(object_key, length('library-data') + 2) AS local_path, size_bytes, last_modified
FROM published_objects
WHERE starts_with(object_key, 'library-data/data/books/')
  AND './' || substr(object_key, length('library-data') + 2) NOT IN (SELECT _url FROM catalog_rows WHERE _url IS NOT NULL)"""

REPUBLISH_CANDIDATES_SQL = r"""
SELECT p.object_key, a.path,
       CASE WHEN a.modified_at > p.last_modified THEN 'newer' ELSE 'size' END AS reason
FROM published_objects p JOIN archive_files a ON p.object_key = 'library-data' || substr(a.path, 2)
WHERE a.modified_at > p.last_modified OR a.size_bytes <> p.size_bytes"""

PUBLISH_UPLOAD_PLAN_SQL = r"""
WITH u AS (SELECT DISTINCT _url FROM catalog_rows WHERE _url IS NOT NULL)
SELECT u._url, 'library-data' || substr(u._url, 2) AS object_key, a.size_bytes
FROM u LEFT JOIN archive_files a ON a.path = u._url
WHERE 'library-data' || substr(u._url, 2) NOT IN (SELECT object_key FROM published_objects)"""

MIRROR_SYNC_PLAN_SQL = r"""
WITH dst AS (
  SELECT substr(path, length('./data/books/') + 1) AS path, size_bytes, modified_at FROM archive_files
  WHERE contains(regexp_extract(path, '[^/]*$'), '.txt') AND starts_with(path, './data/books/')
)
SELECT coalesce(s.path, d.path) AS path,
       CASE WHEN d.path IS NULL THEN 'new' WHEN s.path IS NULL THEN 'deleted'
            WHEN s.modified_at > d.modified_at OR (s.modified_at = d.modified_at AND s.size_bytes <> d.size_bytes)
            THEN 'changed' ELSE 'unchanged' END AS status,
       s.size_bytes AS source_size, s.modified_at AS source_modified_at,
       d.size_bytes AS local_size, d.modified_at AS local_modified_at
FROM mirror_listing s FULL OUTER JOIN dst d ON s.path = d.path"""

DUPLICATE_BOOK_FILES_SQL = f"""WITH c AS ({TEXT_FILE_CANDIDATES_SQL})
SELECT id, CAST(count(*) AS INTEGER) AS files, list_sort(list(path)) AS paths
FROM c WHERE is_candidate GROUP BY id HAVING count(*) >= 2"""

IDENTICAL_TEXTS_SQL = r"""
WITH h AS (SELECT path, sha256(value) AS h FROM book_texts),
g AS (SELECT h, min(path) AS group_path, CAST(count(*) AS INTEGER) AS group_size FROM h GROUP BY h HAVING count(*) > 1)
SELECT path, group_path, group_size FROM h JOIN g USING (h)"""

_BOOKS_CTE = r"""
rd AS (SELECT c.book_id AS id, c.location, s.* EXCLUDE (path) FROM choice c JOIN scored s ON s.path = c.location),
named AS (
  SELECT book_id, location, book_title, author,
         row_number() OVER (PARTITION BY book_id, location ORDER BY book_title NULLS FIRST, author NULLS FIRST) AS r
  FROM dimension
),
bbd AS (
  SELECT rd.id, n.book_title, n.author, rd.location, rd.grade_level, rd.reading_ease
  FROM rd LEFT JOIN named n ON n.book_id = rd.id AND n.location = rd.location AND n.r = 1
)"""

_BOOKS = f"{_SCORING}, {_DIMENSION_CTE}, {_BOOKS_CTE}"

BOOKS_BY_DIFFICULTY_SQL = f"WITH {_BOOKS}\nSELECT * FROM bbd"

AUTHOR_DIFFICULTY_SQL = f"""WITH {_BOOKS}
SELECT author, count(id) AS books, avg(grade_level) AS mean_grade_level, min(grade_level) AS min_grade_level,
       max(grade_level) AS max_grade_level, avg(reading_ease) AS mean_reading_ease
FROM bbd GROUP BY author"""

HARDEST_BOOKS_PER_AUTHOR_SQL = f"""WITH {_BOOKS},
ranked AS (
  SELECT author, id, book_title, grade_level,
         row_number() OVER (PARTITION BY author ORDER BY grade_level DESC, TRY_CAST(id AS DECIMAL(38,0)), id) AS rank
  FROM bbd
)
SELECT author, CAST(rank AS INTEGER) AS rank, id, book_title, grade_level FROM ranked WHERE rank <= 3"""

BOOKS_FOR_READING_LEVEL_SQL = f"""WITH {_BOOKS}
SELECT CAST(row_number() OVER (ORDER BY reading_ease DESC, TRY_CAST(id AS DECIMAL(38,0)), id) AS INTEGER) AS position,
       id, book_title, author, grade_level, reading_ease
FROM bbd WHERE grade_level >= 5.0 AND grade_level < 8.0"""

TEXTBOOK_SCORES_SQL = f"""WITH {_SCORING}
SELECT path, grade_level,
       206.835::DOUBLE - 1.015::DOUBLE * word_count / sentence_count - 84.6::DOUBLE * syllables_count / word_count
         AS reading_ease
FROM scored"""

WORD_TOKENS_SQL = r"""
SELECT path, CAST(generate_subscripts(string_split(value, ' '), 1) AS INTEGER) AS position,
       unnest(string_split(value, ' ')) AS token
FROM book_texts"""

WORD_SYLLABLES_SQL = f"""WITH {PATTERNS_CTE}, {EXCEPTIONS_CTE}, {VOCABULARY_CTE},
tokens AS (SELECT DISTINCT token FROM occurrences)
SELECT t.token, CAST(1 + coalesce(b.breaks, 0) AS INTEGER) AS syllables
FROM tokens t LEFT JOIN breaks b ON lower(t.token) = b.w"""

VALIDATE_TEXTS_SQL = r"""
WITH c AS (
  SELECT path, CAST(length(value) AS BIGINT) AS chars, starts_with(value, chr(65279)) AS has_bom,
         CAST(length(value) - length(replace(value, chr(65533), '')) AS BIGINT) AS replacement_chars,
         CAST((length(value) - length(replace(value, chr(13) || chr(10), ''))) // 2 AS BIGINT) AS crlf
  FROM book_texts
)
SELECT path, chars, chars = 0 AS is_empty, has_bom, replacement_chars, crlf,
       CASE WHEN chars = 0 THEN 'empty' WHEN replacement_chars > 0 THEN 'bad_encoding' END AS issue
FROM c"""

VALIDATE_RAW_CATALOG_SQL = r"""
WITH raw AS (
  SELECT nullif(title, 'None') AS title, nullif(author, 'None') AS author,
         nullif(author_wiki, 'None') AS author_wiki, nullif(language, 'None') AS language,
         nullif(weblink, 'None') AS weblink, nullif(id, 'None') AS id, nullif(_url, 'None') AS _url
  FROM catalog_rows
),
x AS (SELECT *, split_part(regexp_extract(_url, '[^/]*$'), '.', 1) AS stem FROM raw)
SELECT title, author, author_wiki, language, weblink, id, _url,
       CASE WHEN regexp_matches(id, '^[0-9]+$') THEN TRY_CAST(id AS BIGINT) END AS book_id,
       CASE WHEN id IS NULL OR NOT regexp_matches(id, '^[0-9]+$') THEN 'bad_id'
            WHEN _url IS NULL OR NOT starts_with(_url, './data/books/') THEN 'bad_url'
            WHEN NOT regexp_matches(stem, '^[0-9]+$')
                 OR TRY_CAST(stem AS DECIMAL(38,0)) <> TRY_CAST(id AS DECIMAL(38,0)) THEN 'id_mismatch'
       END AS issue
FROM x"""

ENCODING_VARIANT_MISMATCH_SQL = r"""
WITH named AS (
  SELECT path, value, regexp_extract(path, '^(.*/)[^/]*$', 1) AS dir, regexp_extract(path, '[^/]*$') AS name
  FROM book_texts
),
m AS (SELECT dir, regexp_extract(name, '^([0-9]+)\.txt$', 1) AS n, path, value FROM named
      WHERE regexp_matches(name, '^[0-9]+\.txt$')),
v AS (SELECT dir, regexp_extract(name, '^([0-9]+)-8\.txt$', 1) AS n, path, value FROM named
      WHERE regexp_matches(name, '^[0-9]+-8\.txt$'))
SELECT m.path AS main_path, v.path AS variant_path,
       CAST(length(v.value) - length(replace(v.value, chr(65533), '')) AS BIGINT) AS replacement_chars,
       CAST(length(v.value) - length(m.value) AS BIGINT) AS length_diff
FROM m JOIN v USING (dir, n) WHERE m.value <> v.value"""

TOP_WORDS_SQL = r"""
WITH t AS (SELECT lower(unnest(string_split(value, ' '))) AS token FROM book_texts),
c AS (SELECT token, count(*) AS occurrences FROM t WHERE token <> '' GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences
FROM c ORDER BY occurrences DESC, token LIMIT 100"""

_MULTI_DIMENSION_CTE = _DIMENSION_CTE.replace("FROM raw WHERE language = 'en'", "FROM raw WHERE language IN ('en', 'fr', 'de')").replace(
    """locs AS (SELECT DISTINCT book_id, location FROM dimension),
choice AS (
  SELECT l.book_id,
         arg_min(l.location, (contains(l.location, '/old/'), l.location)) AS location,
         (SELECT count(*) FROM locs x WHERE x.book_id IS NOT DISTINCT FROM l.book_id) AS files
  FROM locs l WHERE l.location IN (SELECT path FROM book_texts)
  GROUP BY l.book_id
)""",
    """locs AS (SELECT DISTINCT book_id, language, location FROM dimension),
choice AS (
  SELECT l.book_id, l.language,
         arg_min(l.location, (contains(l.location, '/old/'), l.location)) AS location
  FROM locs l WHERE l.location IN (SELECT path FROM book_texts)
  GROUP BY l.book_id, l.language
)""",
)

MULTILINGUAL_SCORES_SQL = f"""WITH {_SCORING}, {_MULTI_DIMENSION_CTE}
SELECT c.book_id AS id, c.language, s.sentence_count, s.word_count, s.syllables_count, s.grade_level, s.reading_ease
FROM choice c JOIN scored s ON s.path = c.location"""

LANGUAGE_DIFFICULTY_SQL = f"""WITH {_SCORING}, {_MULTI_DIMENSION_CTE},
ms AS (SELECT c.language, s.grade_level, s.reading_ease FROM choice c JOIN scored s ON s.path = c.location),
ranked AS (SELECT language, grade_level, row_number() OVER (PARTITION BY language ORDER BY grade_level) AS r,
                  count(*) OVER (PARTITION BY language) AS n FROM ms)
SELECT m.language, count(*) AS books, avg(m.grade_level) AS mean_grade_level, avg(m.reading_ease) AS mean_reading_ease,
       (SELECT grade_level FROM ranked r WHERE r.language IS NOT DISTINCT FROM m.language AND r.r = ceil(0.5 * r.n))
         AS median_grade_level
FROM ms m GROUP BY m.language"""

_DEV_ROWS_CTE = r"""
raw AS (
  SELECT * FROM (
    SELECT nullif(title, 'None') AS title, nullif(author, 'None') AS author,
           nullif(author_wiki, 'None') AS author_wiki, nullif(language, 'None') AS language,
           nullif(weblink, 'None') AS weblink, nullif(id, 'None') AS id, nullif(_url, 'None') AS _url
    FROM catalog_rows
  )
  ORDER BY CASE WHEN regexp_matches(id, '^[0-9]+$') THEN TRY_CAST(id AS DECIMAL(38,0)) END NULLS LAST,
           _url NULLS FIRST, title NULLS FIRST
  LIMIT 20
),"""

# The development run: the scoring job over the first 20 raw catalog rows.
DEV_READING_DIFFICULTY_SQL = f"""WITH {_SCORING}, {_DEV_ROWS_CTE}
{_DIMENSION_CTE.split("),", 1)[1]}
SELECT c.book_id AS id, s.sentence_count, s.word_count, s.syllables_count, s.grade_level, s.reading_ease
FROM choice c JOIN scored s ON s.path = c.location"""

HYPHENATE_VOCABULARY_SQL = f"""WITH {PATTERNS_CTE}, {EXCEPTIONS_CTE},
voc AS (
  SELECT DISTINCT lower(t) AS w FROM (SELECT unnest(string_split(value, ' ')) AS t FROM book_texts)
  WHERE lower(t) <> ''
),
pattern_words AS (SELECT w FROM voc WHERE length(w) >= 5 AND w NOT IN (SELECT word FROM exceptions)),
subs AS (
  SELECT w, length(w) AS n, i, substr('.' || w || '.', i, l) AS s
  FROM pattern_words, range(1, length(w) + 3) a(i), range(1, (SELECT max(length(letters)) FROM patterns) + 1) b(l)
  WHERE i + l - 1 <= length(w) + 2
),
gaps AS (
  SELECT w, i + pos - 2 AS k, max(level) AS level
  FROM subs JOIN patterns ON s = letters
  WHERE i + pos - 2 BETWEEN 2 AND n - 2
  GROUP BY ALL
),
odd AS (SELECT w, list_sort(list(k)) AS b FROM gaps WHERE level % 2 = 1 GROUP BY w),
cuts AS (
  SELECT p.w, list_concat([0], coalesce(o.b, [])) AS starts, list_concat(coalesce(o.b, []), [length(p.w)]) AS ends
  FROM pattern_words p LEFT JOIN odd o USING (w)
)
SELECT w AS word,
       array_to_string(list_transform(range(1, len(starts) + 1), lambda j: substr(w, starts[j] + 1, ends[j] - starts[j])), '-')
         AS hyphenated,
       CAST(len(starts) AS INTEGER) AS pieces
FROM cuts
UNION ALL
SELECT v.w, e.hyphenated, CAST(length(e.hyphenated) - length(replace(e.hyphenated, '-', '')) + 1 AS INTEGER)
FROM voc v JOIN exceptions e ON v.w = e.word WHERE length(v.w) >= 5
UNION ALL
SELECT w, w, 1 FROM voc WHERE length(w) < 5"""

VOCABULARY_PER_TEXT_SQL = r"""
WITH c AS (
  SELECT path, CAST(length(value) - length(replace(value, ' ', '')) + 1 AS INTEGER) AS tokens,
         CAST(len(list_distinct(list_filter(string_split(lower(value), ' '), lambda t: t <> ''))) AS BIGINT)
           AS distinct_tokens
  FROM book_texts
)
SELECT path, tokens, distinct_tokens, distinct_tokens::DOUBLE / tokens::DOUBLE AS type_token_ratio FROM c"""

MIRROR_CHANGES_SQL = f"SELECT * FROM ({MIRROR_SYNC_PLAN_SQL}) WHERE status <> 'deleted'"

ORACLES: dict[str, str] = {
    "score_texts": SCORE_TEXTS_SQL,
    "sentence_counts": SENTENCE_COUNTS_SQL,
    "word_counts": WORD_COUNTS_SQL,
    "hyphen_pattern_table": HYPHEN_PATTERN_TABLE_SQL,
    "hyphen_exception_table": HYPHEN_EXCEPTION_TABLE_SQL,
    "syllables_per_book": SYLLABLES_PER_BOOK_SQL,
    "catalog_dimension": CATALOG_DIMENSION_SQL,
    "pick_scored_file": PICK_SCORED_FILE_SQL,
    "reading_difficulty": READING_DIFFICULTY_SQL,
    "corpus_totals": CORPUS_TOTALS_SQL,
    "grade_band_counts": GRADE_BAND_COUNTS_SQL,
    "difficulty_percentiles": DIFFICULTY_PERCENTILES_SQL,
    "long_sentence_books": LONG_SENTENCE_BOOKS_SQL,
    "text_file_candidates": TEXT_FILE_CANDIDATES_SQL,
    "file_type_summary": FILE_TYPE_SUMMARY_SQL,
    "fetched_per_week": FETCHED_PER_WEEK_SQL,
    "orphan_catalog_files": ORPHAN_CATALOG_FILES_SQL,
    "stale_published_objects": STALE_PUBLISHED_OBJECTS_SQL,
    "republish_candidates": REPUBLISH_CANDIDATES_SQL,
    "publish_upload_plan": PUBLISH_UPLOAD_PLAN_SQL,
    "mirror_sync_plan": MIRROR_SYNC_PLAN_SQL,
    "duplicate_book_files": DUPLICATE_BOOK_FILES_SQL,
    "identical_texts": IDENTICAL_TEXTS_SQL,
    "books_by_difficulty": BOOKS_BY_DIFFICULTY_SQL,
    "author_difficulty": AUTHOR_DIFFICULTY_SQL,
    "hardest_books_per_author": HARDEST_BOOKS_PER_AUTHOR_SQL,
    "books_for_reading_level": BOOKS_FOR_READING_LEVEL_SQL,
    "textbook_scores": TEXTBOOK_SCORES_SQL,
    "word_tokens": WORD_TOKENS_SQL,
    "word_syllables": WORD_SYLLABLES_SQL,
    "validate_texts": VALIDATE_TEXTS_SQL,
    "validate_raw_catalog": VALIDATE_RAW_CATALOG_SQL,
    "encoding_variant_mismatch": ENCODING_VARIANT_MISMATCH_SQL,
    "top_words": TOP_WORDS_SQL,
    "multilingual_scores": MULTILINGUAL_SCORES_SQL,
    "language_difficulty": LANGUAGE_DIFFICULTY_SQL,
    "dev_reading_difficulty": DEV_READING_DIFFICULTY_SQL,
    "hyphenate_vocabulary": HYPHENATE_VOCABULARY_SQL,
    "approx_vocabulary_per_text": VOCABULARY_PER_TEXT_SQL,
    # Streams and incremental runs end in the same rows as their batch jobs.
    "score_text_stream": SCORE_TEXTS_SQL,
    "incremental_scores": SCORE_TEXTS_SQL,
    "mirror_change_stream": MIRROR_CHANGES_SQL,
    "weekly_fetch_stream": FETCHED_PER_WEEK_SQL,
}
