"""Reference SQL for DuckDB that states what many jobs return.

Each constant is one query over the tables registered as views by their
names. It is an independent statement of the result, used by the tests to
check the Spark jobs: the dictionary is read line by line (the dump has one
element per line) instead of by an XML parser, and every step is plain SQL.
"""

from __future__ import annotations

# Unicode white space as Python's str.isspace sees it, as an RE2 class body.
_WS = r"\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_KATA = r"^[\x{30a0}-\x{30ff}]+$"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _decode(expr: str) -> str:
    """Decode the five XML escapes; other named references become bare names.
    '&amp;' is parked on U+E000 first, so '&amp;lt;' decodes to '&lt;'."""
    x = f"replace({expr}, '&amp;', chr(57344))"
    for ent, ch in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "''")):
        x = f"replace({x}, '&{ent};', '{ch}')"
    x = f"regexp_replace({x}, '&([A-Za-z_][-A-Za-z0-9._:]*);', '\\1', 'g')"
    return f"replace({x}, chr(57344), '&')"


# The lines of every entry, tagged with the entry they belong to, the element
# they hold, and the sense they fall in; plus per-entry well-formedness
# (every opened k_ele, r_ele and sense element is closed).
ENTRY_ELEMENTS_CTE = f"""
lines0 AS (
  SELECT src_file, line_no, line,
         CASE WHEN regexp_matches(line, '^\\s*<entry(\\s[^>]*)?>') THEN line_no END AS o,
         CASE WHEN regexp_matches(line, '</entry>\\s*$') THEN line_no END AS c
  FROM lexicon_lines),
lines1 AS (
  SELECT *, max(o) OVER (PARTITION BY src_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS s,
         max(c) OVER (PARTITION BY src_file ORDER BY line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e
  FROM lines0),
el AS (
  SELECT src_file, s AS entry_line, line_no, line,
         regexp_extract(line, '^\\s*<(/?)([A-Za-z_]+)', 2) AS tag,
         regexp_matches(line, '^\\s*</') AS closing,
         regexp_matches(line, '/>\\s*$') AS selfclose
  FROM lines1 WHERE s IS NOT NULL AND (e IS NULL OR s > e)),
el2 AS (
  SELECT *, sum(CASE WHEN tag = 'sense' AND NOT closing AND NOT selfclose THEN 1 ELSE 0 END)
              OVER (PARTITION BY src_file, entry_line ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS sense_pos
  FROM el),
entry_ok AS (
  SELECT src_file, entry_line,
         bool_and(opens = closes) AS ok
  FROM (SELECT src_file, entry_line, tag,
               sum(CASE WHEN NOT closing AND NOT selfclose THEN 1 ELSE 0 END) AS opens,
               sum(CASE WHEN closing THEN 1 ELSE 0 END) AS closes
        FROM el2 WHERE tag IN ('k_ele', 'r_ele', 'sense', 'entry') GROUP BY ALL)
  GROUP BY ALL),
good AS (SELECT * FROM el2 JOIN entry_ok USING (src_file, entry_line) WHERE ok),
seqs AS (
  SELECT src_file, entry_line,
         TRY_CAST(trim(regexp_extract(line, '<ent_seq>(.*)</ent_seq>', 1)) AS BIGINT) AS ent_seq
  FROM good WHERE tag = 'ent_seq'),
all_entries AS (SELECT src_file, entry_line FROM entry_ok WHERE ok),
forms AS (
  SELECT src_file, entry_line, line_no, tag AS kind,
         {_decode("regexp_extract(line, '<(?:keb|reb)>(.*)</(?:keb|reb)>', 1)")} AS form
  FROM good WHERE tag IN ('keb', 'reb') AND NOT selfclose),
kata AS (SELECT * FROM forms WHERE regexp_matches(form, '{_KATA}')),
sources AS (
  SELECT src_file, entry_line, sense_pos, line_no,
         CASE WHEN regexp_matches(line, 'xml:lang="') THEN regexp_extract(line, 'xml:lang="([^"]*)"', 1) END
           AS lang
  FROM good WHERE tag = 'lsource'),
glosses AS (
  SELECT src_file, entry_line, sense_pos, line_no,
         CASE WHEN selfclose THEN NULL
              ELSE NULLIF({_decode("regexp_extract(line, '<gloss[^>]*>(.*)</gloss>', 1)")}, '') END AS text
  FROM good WHERE tag = 'gloss'),
senses AS (SELECT DISTINCT src_file, entry_line, sense_pos FROM good WHERE tag = 'sense' AND NOT closing),
first_src AS (
  SELECT src_file, entry_line, sense_pos, arg_min(coalesce(lang, 'eng'), line_no) AS code
  FROM sources GROUP BY ALL),
origin AS (
  SELECT a.src_file, a.entry_line, arg_min(f.code, f.sense_pos) AS code
  FROM all_entries a LEFT JOIN first_src f USING (src_file, entry_line) GROUP BY ALL),
first_form AS (
  SELECT a.src_file, a.entry_line,
         arg_min(k.form, (CASE WHEN k.kind = 'keb' THEN 0 ELSE 1 END, k.line_no)) AS word
  FROM all_entries a LEFT JOIN kata k USING (src_file, entry_line) GROUP BY ALL),
loan_pairs AS (
  SELECT o.src_file, o.entry_line, f.word, o.code
  FROM origin o JOIN first_form f USING (src_file, entry_line)
  WHERE o.code IS NOT NULL AND f.word IS NOT NULL),
form_list AS (
  SELECT src_file, entry_line, line_no, form AS word,
         row_number() OVER (PARTITION BY src_file, entry_line ORDER BY line_no) AS pos
  FROM (SELECT k.*, bool_or(kind = 'keb') OVER (PARTITION BY src_file, entry_line) AS has_keb FROM kata k)
  WHERE (has_keb AND kind = 'keb') OR (NOT has_keb AND kind = 'reb')),
gap AS (
  SELECT s.src_file, s.entry_line, min(s.sense_pos) AS first_gap
  FROM senses s LEFT JOIN first_src f USING (src_file, entry_line, sense_pos)
  WHERE f.code IS NULL GROUP BY ALL),
lead_senses AS (
  SELECT f.src_file, f.entry_line, f.sense_pos, f.code
  FROM first_src f LEFT JOIN gap g USING (src_file, entry_line)
  WHERE g.first_gap IS NULL OR f.sense_pos < g.first_gap),
meanings AS (
  SELECT l.src_file, l.entry_line, l.sense_pos,
         coalesce(string_agg({_strip("g.text")}, '; ' ORDER BY g.line_no)
                    FILTER (WHERE g.text IS NOT NULL), '') AS meaning
  FROM lead_senses l LEFT JOIN glosses g USING (src_file, entry_line, sense_pos) GROUP BY ALL),
catalog_raw AS (
  SELECT l.src_file, l.entry_line, l.sense_pos, f.pos AS form_pos, l.code, f.word, m.meaning
  FROM lead_senses l JOIN form_list f USING (src_file, entry_line)
  JOIN meanings m USING (src_file, entry_line, sense_pos)),
catalog AS (
  SELECT code, word,
         arg_min(meaning, (src_file, entry_line, sense_pos, form_pos)) AS meaning,
         min({{'f': src_file, 'l': entry_line, 's': sense_pos, 'p': form_pos}}) AS first
  FROM catalog_raw GROUP BY ALL)
"""

# Training words, their n-grams, vocabulary, TF-IDF weights and the
# nearest-centroid model fitted on all of them.
TRAINING_CTE = """
words AS (
  SELECT d.word, d.code, coalesce(n.name, d.code) AS language
  FROM (SELECT DISTINCT word, code FROM loan_pairs WHERE code IN ('eng', 'fre', 'ger')) d
  LEFT JOIN lang_names n ON n.code = d.code),
classes AS (
  SELECT (row_number() OVER (ORDER BY language) - 1)::INT AS label, language
  FROM (SELECT DISTINCT language FROM words)),
tw AS (SELECT w.*, c.label FROM words w JOIN classes c USING (language)),
grams AS (
  SELECT w.word, w.code, w.label, substring(' ' || lower(w.word) || ' ', i, n) AS ngram
  FROM tw w, generate_series(2, 4) AS g(n),
       generate_series(1, length(' ' || lower(w.word) || ' ') - n + 1) AS s(i)
  WHERE n <= length(' ' || lower(w.word) || ' ')),
tf AS (SELECT word, code, label, ngram, count(*)::INT AS tf FROM grams GROUP BY ALL),
n_docs AS (SELECT count(*) AS n FROM tw),
vocab AS (
  SELECT ngram, (row_number() OVER (ORDER BY ngram) - 1)::INT AS feature_id, df,
         ln((1 + (SELECT n FROM n_docs)) / (1 + df)) + 1 AS idf
  FROM (SELECT ngram, count(*) AS df FROM tf GROUP BY ngram) WHERE df >= 2),
raw_w AS (SELECT t.*, (1 + ln(t.tf)) * v.idf AS w FROM tf t JOIN vocab v USING (ngram)),
weights AS (
  SELECT word, code, label, ngram, w / sqrt(sum(w * w) OVER (PARTITION BY word, code)) AS weight
  FROM raw_w),
class_n AS (SELECT label, count(*) AS n FROM tw GROUP BY label)
"""

_CENTROID_FAST = """
centroid_sums AS (SELECT label, ngram, sum(weight) AS s FROM weights GROUP BY ALL),
centroid2 AS (
  SELECT c.label, v.ngram, coalesce(cs.s, 0) / cn.n AS coef
  FROM classes c CROSS JOIN vocab v
  LEFT JOIN centroid_sums cs ON cs.label = c.label AND cs.ngram = v.ngram
  JOIN class_n cn ON cn.label = c.label),
icpt AS (SELECT label, -0.5 * sum(coef * coef) AS b FROM centroid2 GROUP BY label)
"""


def _score_cte(words_sql: str) -> str:
    """Decision scores of the words selected by ``words_sql`` (column word)."""
    return f"""
inputs AS ({words_sql}),
in_grams AS (
  SELECT w.word, substring(' ' || lower(w.word) || ' ', i, n) AS ngram
  FROM inputs w, generate_series(2, 4) AS g(n),
       generate_series(1, length(' ' || lower(w.word) || ' ') - n + 1) AS s(i)
  WHERE n <= length(' ' || lower(w.word) || ' ')),
in_tf AS (SELECT word, ngram, count(*) AS tf FROM in_grams GROUP BY ALL),
in_w AS (SELECT t.word, t.ngram, (1 + ln(t.tf)) * v.idf AS w FROM in_tf t JOIN vocab v USING (ngram)),
in_norm AS (SELECT word, sqrt(sum(w * w)) AS nrm FROM in_w GROUP BY word),
dots AS (
  SELECT i.word, c.label, sum(i.w * c.coef) AS d
  FROM in_w i JOIN centroid2 c USING (ngram) GROUP BY ALL),
scores AS (
  SELECT w.word, k.label, coalesce(d.d / n.nrm, 0) + k.b AS score
  FROM inputs w CROSS JOIN icpt k
  LEFT JOIN dots d ON d.word = w.word AND d.label = k.label
  LEFT JOIN in_norm n ON n.word = w.word),
pred AS (SELECT word, arg_max(label, (score, -label)) AS label FROM scores GROUP BY word)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


_LEX = _with(ENTRY_ELEMENTS_CTE)
_TRAIN = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _CENTROID_FAST)
_STORED_WORDS = f"SELECT DISTINCT word FROM word_requests WHERE regexp_matches(word, '{_KATA}')"
_CLEAN_WORDS = (f"SELECT DISTINCT {_strip('word')} AS word FROM word_requests "
                f"WHERE regexp_matches({_strip('word')}, '{_KATA}')")
_TRAIN_SCORE = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _CENTROID_FAST,
                     _score_cte("SELECT word FROM tw GROUP BY word"))

ENTRY_ORIGIN_LANGUAGE_SQL = _LEX + """
SELECT o.src_file, o.entry_line, s.ent_seq, o.code FROM origin o LEFT JOIN seqs s USING (src_file, entry_line)"""

FIRST_KATAKANA_FORM_SQL = _LEX + """
SELECT f.src_file, f.entry_line, s.ent_seq, f.word FROM first_form f LEFT JOIN seqs s USING (src_file, entry_line)"""

EXTRACT_LOANWORDS_SQL = _LEX + "SELECT src_file, entry_line, word, code FROM loan_pairs"

KEEP_CLASSES_SQL = _LEX + """
SELECT src_file, entry_line, word, code FROM loan_pairs WHERE code IN ('eng', 'fre', 'ger')"""

DECODE_LANGUAGE_SQL = _LEX + """
SELECT p.src_file, p.entry_line, p.word, p.code, coalesce(n.name, p.code) AS language
FROM loan_pairs p LEFT JOIN lang_names n ON n.code = p.code"""

DEDUP_LOANWORD_PAIRS_SQL = _LEX + """
SELECT word, code, min({'f': src_file, 'l': entry_line}).f AS first_file,
       min({'f': src_file, 'l': entry_line}).l AS first_line,
       count(*) AS n_entries
FROM loan_pairs GROUP BY word, code"""

LOANWORD_HOMOGRAPHS_SQL = _LEX + """
SELECT word, list_sort(list(DISTINCT code)) AS codes, count(*) AS n_entries
FROM loan_pairs GROUP BY word HAVING count(DISTINCT code) >= 2"""

UNKNOWN_DONOR_CODES_SQL = _LEX + """
, codes AS (SELECT DISTINCT src_file, entry_line, coalesce(lang, 'eng') AS code FROM sources)
SELECT c.code, n.code IS NOT NULL AS in_names, k.code IS NOT NULL AS in_countries, count(*) AS n_entries
FROM codes c LEFT JOIN lang_names n ON n.code = c.code LEFT JOIN lang_countries k ON k.code = c.code
GROUP BY ALL HAVING NOT (n.code IS NOT NULL AND k.code IS NOT NULL)"""

ALL_KATAKANA_FORMS_SQL = _LEX + "SELECT src_file, entry_line, pos::INT AS pos, word FROM form_list"

LEADING_SENSES_SQL = _LEX + "SELECT src_file, entry_line, sense_pos::INT AS sense_pos, code FROM lead_senses"

SENSE_MEANINGS_SQL = _LEX + "SELECT src_file, entry_line, sense_pos::INT AS sense_pos, meaning FROM meanings"

EXPAND_FORMS_SQL = _LEX + """
SELECT src_file, entry_line, sense_pos::INT AS sense_pos, form_pos::INT AS form_pos, code, word, meaning
FROM catalog_raw"""

DEDUP_FIRST_MEANING_SQL = _LEX + """
SELECT code, word, meaning, first.f AS first_file, first.l AS first_line, first.s::INT AS first_sense
FROM catalog"""

LANGUAGE_WORD_COUNTS_SQL = _LEX + """
SELECT code, count(*) AS n_words FROM catalog GROUP BY code HAVING count(*) >= 2"""

ATTACH_COUNTRY_SQL = _LEX + """
SELECT c.code, coalesce(m.language, c.code) AS language, coalesce(m.country, c.code) AS country,
       coalesce(m.iso2, 'XX') AS iso2
FROM (SELECT DISTINCT code FROM catalog) c LEFT JOIN lang_countries m ON m.code = c.code"""

CATALOG_TOTALS_SQL = _LEX + """
SELECT count(DISTINCT code) AS n_languages, count(*) AS n_words FROM catalog"""

TOP_LANGUAGES_SQL = _LEX + """
, per AS (SELECT code, count(*) AS n_words, min(first) AS seen
          FROM catalog GROUP BY code)
SELECT (row_number() OVER (ORDER BY p.n_words DESC, p.seen))::INT AS rank, p.code,
       coalesce(m.language, p.code) AS language, p.n_words
FROM per p LEFT JOIN lang_countries m ON m.code = p.code
QUALIFY row_number() OVER (ORDER BY p.n_words DESC, p.seen) <= 10"""

PREPROCESS_WORDS_SQL = _TRAIN + "SELECT word, code, language, label FROM tw"

ENCODE_LABELS_SQL = _TRAIN + "SELECT label, language FROM classes"

CLASS_DISTRIBUTION_SQL = _TRAIN + "SELECT language, count(*) AS n FROM tw GROUP BY language"

CHAR_NGRAMS_SQL = _TRAIN + "SELECT word, code, ngram, tf FROM tf"

FIT_VOCABULARY_SQL = _TRAIN + "SELECT ngram, feature_id, df, idf FROM vocab"

TFIDF_FEATURES_SQL = _TRAIN + "SELECT word, code, ngram, weight FROM weights"

CLASS_NGRAM_PROFILE_SQL = _TRAIN + """
, means AS (
  SELECT c.language, s.ngram, s.s / n.n AS mean_weight
  FROM centroid_sums s JOIN classes c USING (label) JOIN class_n n USING (label))
SELECT language, (row_number() OVER (PARTITION BY language ORDER BY round(mean_weight, 12) DESC, ngram))::INT AS rank,
       ngram, mean_weight
FROM means QUALIFY rank <= 10"""

CENTROID_MODEL_SQL = _TRAIN + """
SELECT label, ngram, coef FROM centroid2
UNION ALL SELECT label, NULL AS ngram, b AS coef FROM icpt"""

PREDICTION_TABLE_SQL = _TRAIN_SCORE + """
SELECT t.word, t.code, c1.language AS true_language, c2.language AS predicted_language,
       t.label = p.label AS correct
FROM tw t JOIN pred p ON p.word = t.word
JOIN classes c1 ON c1.label = t.label JOIN classes c2 ON c2.label = p.label"""

_PRED_ROWS = PREDICTION_TABLE_SQL

ACCURACY_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE correct) AS n_correct,
       (count(*) FILTER (WHERE correct))::DOUBLE / count(*) AS accuracy
FROM ({_PRED_ROWS})"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_PRED_ROWS}),
l AS (SELECT true_language AS x FROM p UNION SELECT predicted_language FROM p)
SELECT a.x AS true_language, b.x AS predicted_language,
       (SELECT count(*) FROM p WHERE p.true_language = a.x AND p.predicted_language = b.x) AS n
FROM l a CROSS JOIN l b"""

CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({_PRED_ROWS}),
l AS (SELECT true_language AS x FROM p UNION SELECT predicted_language FROM p),
per AS (
  SELECT l.x AS label,
         (SELECT count(*) FROM p WHERE true_language = l.x AND predicted_language = l.x) AS tp,
         (SELECT count(*) FROM p WHERE predicted_language = l.x) AS n_pred,
         (SELECT count(*) FROM p WHERE true_language = l.x) AS support
  FROM l),
m AS (
  SELECT label, CASE WHEN n_pred = 0 THEN 0 ELSE tp / n_pred END AS precision,
         CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall, support, tp FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
t AS (SELECT sum(support) AS s, sum(tp) AS tp FROM f)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', t.tp / t.s, t.tp / t.s, t.tp / t.s, t.s FROM t
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f"""

EXPORT_PREDICTIONS_CSV_SQL = f"""
SELECT word AS katakana, true_language, predicted_language, CASE WHEN correct THEN 'True' ELSE 'False' END
       AS correct
FROM ({_PRED_ROWS})"""

_SPLIT_CTE = """
counts AS (SELECT label, count(*) AS n_k FROM tw GROUP BY label),
tot AS (SELECT sum(n_k) AS n, sum(n_k) - ceil(0.2 * sum(n_k)) AS n_train FROM counts),
shares AS (SELECT c.label, c.n_k, c.n_k / t.n * t.n_train AS share, t.n_train FROM counts c, tot t),
fl AS (SELECT *, floor(share) AS base, share - floor(share) AS frac FROM shares),
quota AS (
  SELECT label, n_k, base + CASE WHEN row_number() OVER (ORDER BY frac DESC, label)
                                      <= n_train - sum(base) OVER () THEN 1 ELSE 0 END AS q
  FROM fl),
ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.label ORDER BY md5('42' || chr(1) || t.word || chr(1) || t.code),
                                 t.word, t.code) AS r
  FROM tw t),
split AS (SELECT r.word, r.code, r.label, CASE WHEN r.r <= q.q THEN 'train' ELSE 'test' END AS split
          FROM ranked r JOIN quota q USING (label))
"""

STRATIFIED_SPLIT_SQL = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _SPLIT_CTE) + \
    "SELECT word, code, label, split FROM split"

SPLIT_LEAKAGE_SQL = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _SPLIT_CTE) + """
SELECT s.word, s.code, t.language, s.split
FROM split s JOIN tw t USING (word, code)
WHERE s.word IN (SELECT word FROM split GROUP BY word HAVING min(split) <> max(split))"""

CLASS_WEIGHTS_SQL = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _SPLIT_CTE) + """
, nt AS (SELECT label, count(*) AS n_train FROM split WHERE split = 'train' GROUP BY label)
SELECT label, n_train, (SELECT sum(n_train) FROM nt) / ((SELECT count(*) FROM nt) * n_train) AS weight FROM nt"""

CORPUS_SUMMARY_SQL = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _SPLIT_CTE) + """
SELECT 'raw' AS stage, count(*) AS n_rows, count(DISTINCT code) AS n_classes, NULL::BIGINT AS n_features
FROM loan_pairs
UNION ALL SELECT 'cleaned', count(*), count(DISTINCT label), (SELECT count(*) FROM vocab) FROM tw
UNION ALL SELECT split, count(*), count(DISTINCT label), (SELECT count(*) FROM vocab) FROM split GROUP BY split"""

DECISION_SCORES_SQL = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _CENTROID_FAST, _score_cte(_STORED_WORDS)) + \
    "SELECT word, label, score FROM scores"

PREDICT_CLASS_SQL = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _CENTROID_FAST, _score_cte(_STORED_WORDS)) + \
    "SELECT p.word, p.label, c.language FROM pred p JOIN classes c USING (label)"

SOFTMAX_CONFIDENCE_SQL = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _CENTROID_FAST, _score_cte(_CLEAN_WORDS)) + """
, mx AS (SELECT word, max(score) AS m FROM scores GROUP BY word),
ex AS (SELECT s.word, s.label, exp(s.score - mx.m) AS e FROM scores s JOIN mx USING (word))
SELECT word, label, round(e / sum(e) OVER (PARTITION BY word), 4) AS confidence FROM ex"""

ATTACH_CLASS_META_SQL = _with(ENTRY_ELEMENTS_CTE, TRAINING_CTE, _CENTROID_FAST, _score_cte(_CLEAN_WORDS)) + """
, mx AS (SELECT word, max(score) AS m FROM scores GROUP BY word),
ex AS (SELECT s.word, s.label, exp(s.score - mx.m) AS e FROM scores s JOIN mx USING (word))
SELECT e.word, c.language, st.country, st.iso2, st.color, round(e.e / sum(e.e) OVER (PARTITION BY e.word), 4)
       AS confidence
FROM ex e JOIN classes c USING (label) JOIN class_styles st ON st.language = c.language"""

PREDICT_WORDS_SQL = _with(
    ENTRY_ELEMENTS_CTE, TRAINING_CTE, _CENTROID_FAST,
    _score_cte(f"SELECT DISTINCT regexp_replace(word, '\\n$', '') AS word FROM word_requests "
               f"WHERE regexp_matches(word, '^[\\x{{30a0}}-\\x{{30ff}}]+\\n?$')")) + """
, req AS (SELECT DISTINCT request_id, word FROM word_requests)
SELECT r.request_id, r.word,
       CASE WHEN regexp_matches(r.word, '^[\\x{30a0}-\\x{30ff}]+\\n?$') THEN c.language
            ELSE '(invalid — not pure katakana)' END AS prediction
FROM req r LEFT JOIN pred p ON p.word = regexp_replace(r.word, '\\n$', '') LEFT JOIN classes c USING (label)"""

FILTER_SCRIPT_SQL = """
SELECT request_id, word FROM word_requests WHERE regexp_matches(word, '^[\\x{30a0}-\\x{30ff}]+\\n?$')"""

VALIDATE_WORDS_SQL = f"""
SELECT request_id, {_strip('word')} AS clean,
       CASE WHEN word IS NULL OR {_strip('word')} = '' THEN 'empty'
            WHEN NOT regexp_matches({_strip('word')}, '{_KATA}') THEN 'script' END AS error
FROM (SELECT DISTINCT request_id, word FROM word_requests)"""

SPLIT_WORDS_SQL = f"""
SELECT request_id, (pos)::INT AS pos, token FROM (
  SELECT request_id, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS token
  FROM (SELECT request_id, regexp_extract_all(word, '[^{_WS}]+') AS toks
        FROM (SELECT DISTINCT request_id, word FROM word_requests) WHERE word IS NOT NULL))"""

VALIDATE_TEXTS_SQL = f"""
SELECT text_id, {_strip('text')} AS clean,
       CASE WHEN text IS NULL OR {_strip('text')} = '' THEN 'empty' END AS error
FROM (SELECT DISTINCT text_id, text FROM text_requests)"""

INGEST_WORD_REQUESTS_SQL = """
SELECT request_id, any_value(received_at) AS received_at, any_value(ingested_at) AS ingested_at,
       any_value(channel) AS channel, any_value(word) AS word, count(*)::INT AS n_deliveries
FROM word_requests GROUP BY request_id"""

INGEST_TEXT_REQUESTS_SQL = """
SELECT text_id, any_value(received_at) AS received_at, any_value(ingested_at) AS ingested_at,
       any_value(channel) AS channel, any_value(text) AS text, count(*)::INT AS n_deliveries
FROM text_requests GROUP BY text_id"""

_LABELLER = f"""
WITH t AS (SELECT DISTINCT text_id, {_strip('text')} AS clean FROM text_requests),
v AS (SELECT text_id, clean, regexp_extract_all(lower(clean), '\\pL+') AS toks FROM t WHERE clean <> ''),
rules(i, raw_label, kw) AS (VALUES
  (0, 'Joy', ['happy', 'glad', 'smile']), (1, 'sadness', ['tears', 'lonely', 'sorrow']),
  (2, 'anger', ['furious', 'rage', 'annoyed']), (3, 'fear', ['afraid', 'nervous', 'worried']),
  (4, 'SURPRISE', ['suddenly', 'wow', 'shocked']), (5, 'calm', ['quiet', 'weather']),
  (6, 'disgust', ['gross', 'rotten'])),
hits AS (
  SELECT v.text_id, r.i, r.raw_label, len(list_filter(v.toks, lambda x: list_contains(r.kw, x))) AS h
  FROM v CROSS JOIN rules r),
best AS (
  SELECT text_id, CASE WHEN max(h) > 0 THEN arg_max(raw_label, (h, -i)) ELSE 'unknown' END AS raw_label
  FROM hits GROUP BY text_id),
lab AS (
  SELECT b.text_id, v.clean, b.raw_label,
         CASE WHEN lower(b.raw_label) IN ('joy', 'sadness', 'anger', 'fear', 'surprise', 'disgust', 'neutral')
              THEN lower(b.raw_label) ELSE 'neutral' END AS emotion
  FROM best b JOIN v USING (text_id))
"""

NORMALIZE_LABEL_SQL = _LABELLER + "SELECT text_id, raw_label, emotion FROM lab"

_PLAYLISTS = """
pl AS (
  SELECT coalesce(t.emotion, w.emotion) AS emotion, coalesce(t.m, []) AS music_list, coalesce(w.l, []) AS loanwords
  FROM (SELECT emotion, list({'title': title, 'video_id': video_id} ORDER BY position) AS m
        FROM mood_tracks GROUP BY emotion) t
  FULL OUTER JOIN (SELECT emotion, list({'katakana': katakana, 'meaning': meaning, 'language': language,
                                         'iso2': iso2} ORDER BY position) AS l
                   FROM mood_words GROUP BY emotion) w ON t.emotion = w.emotion)
"""

MOOD_PLAYLISTS_SQL = "WITH " + _PLAYLISTS + "SELECT emotion, music_list, loanwords FROM pl"

RECOMMEND_BY_LABEL_SQL = _LABELLER + "," + _PLAYLISTS + """
SELECT l.text_id, l.clean AS text, l.emotion,
       coalesce(p.music_list, []::STRUCT(title VARCHAR, video_id VARCHAR)[]) AS music_list,
       coalesce(p.loanwords, []::STRUCT(katakana VARCHAR, meaning VARCHAR, language VARCHAR, iso2 VARCHAR)[])
         AS loanwords
FROM lab l LEFT JOIN pl p ON p.emotion = l.emotion"""

LIST_CLASSES_SQL = _TRAIN + """
SELECT c.label, c.language, s.iso2, s.country, s.color FROM classes c JOIN class_styles s USING (language)"""

GROUP_CATALOG_SQL = _LEX + """
SELECT c.code, coalesce(m.language, c.code) AS language, coalesce(m.country, c.code) AS country,
       coalesce(m.iso2, 'XX') AS iso2, list({'katakana': c.word, 'meaning': c.meaning} ORDER BY c.word) AS words
FROM catalog c LEFT JOIN lang_countries m ON m.code = c.code GROUP BY ALL"""

EXPORT_CATALOG_SQL = _LEX + """
SELECT c.code, coalesce(m.language, c.code) AS language, coalesce(m.country, c.code) AS country,
       coalesce(m.iso2, 'XX') AS iso2, count(*) AS n_words,
       list({'katakana': c.word, 'meaning': c.meaning} ORDER BY c.word) AS words
FROM catalog c LEFT JOIN lang_countries m ON m.code = c.code GROUP BY ALL"""

LEXICON_QUARANTINE_SQL = _LEX + """
SELECT e.src_file, e.entry_line, count(*)::INT AS n_lines, string_agg(e.line, chr(10) ORDER BY e.line_no) AS raw
FROM el e JOIN entry_ok k USING (src_file, entry_line) WHERE NOT k.ok GROUP BY ALL"""

REFERENCE_SQL = {
    "entry_origin_language": ENTRY_ORIGIN_LANGUAGE_SQL,
    "first_katakana_form": FIRST_KATAKANA_FORM_SQL,
    "extract_loanwords": EXTRACT_LOANWORDS_SQL,
    "keep_classes": KEEP_CLASSES_SQL,
    "decode_language": DECODE_LANGUAGE_SQL,
    "dedup_loanword_pairs": DEDUP_LOANWORD_PAIRS_SQL,
    "loanword_homographs": LOANWORD_HOMOGRAPHS_SQL,
    "unknown_donor_codes": UNKNOWN_DONOR_CODES_SQL,
    "all_katakana_forms": ALL_KATAKANA_FORMS_SQL,
    "leading_senses": LEADING_SENSES_SQL,
    "sense_meanings": SENSE_MEANINGS_SQL,
    "expand_forms": EXPAND_FORMS_SQL,
    "dedup_first_meaning": DEDUP_FIRST_MEANING_SQL,
    "language_word_counts": LANGUAGE_WORD_COUNTS_SQL,
    "attach_country": ATTACH_COUNTRY_SQL,
    "catalog_totals": CATALOG_TOTALS_SQL,
    "top_languages": TOP_LANGUAGES_SQL,
    "group_catalog": GROUP_CATALOG_SQL,
    "export_catalog": EXPORT_CATALOG_SQL,
    "lexicon_quarantine": LEXICON_QUARANTINE_SQL,
    "preprocess_words": PREPROCESS_WORDS_SQL,
    "encode_labels": ENCODE_LABELS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "char_ngrams": CHAR_NGRAMS_SQL,
    "fit_vocabulary": FIT_VOCABULARY_SQL,
    "tfidf_features": TFIDF_FEATURES_SQL,
    "class_ngram_profile": CLASS_NGRAM_PROFILE_SQL,
    "centroid_model": CENTROID_MODEL_SQL,
    "prediction_table": PREDICTION_TABLE_SQL,
    "accuracy": ACCURACY_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "export_predictions_csv": EXPORT_PREDICTIONS_CSV_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "split_leakage": SPLIT_LEAKAGE_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "corpus_summary": CORPUS_SUMMARY_SQL,
    "list_classes": LIST_CLASSES_SQL,
    "decision_scores": DECISION_SCORES_SQL,
    "predict_class": PREDICT_CLASS_SQL,
    "softmax_confidence": SOFTMAX_CONFIDENCE_SQL,
    "attach_class_meta": ATTACH_CLASS_META_SQL,
    "predict_words": PREDICT_WORDS_SQL,
    "filter_script": FILTER_SCRIPT_SQL,
    "validate_words": VALIDATE_WORDS_SQL,
    "split_words": SPLIT_WORDS_SQL,
    "validate_texts": VALIDATE_TEXTS_SQL,
    "ingest_word_requests": INGEST_WORD_REQUESTS_SQL,
    "ingest_text_requests": INGEST_TEXT_REQUESTS_SQL,
    "normalize_label": NORMALIZE_LABEL_SQL,
    "mood_playlists": MOOD_PLAYLISTS_SQL,
    "recommend_by_label": RECOMMEND_BY_LABEL_SQL,
}
