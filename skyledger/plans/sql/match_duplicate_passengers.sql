-- DuckDB's edit distance counts bytes, so each pair is first rewritten in one-byte letters.
WITH pairs AS (
    SELECT a.passenger_seq AS seq_a, b.passenger_seq AS seq_b,
           a.passenger_id AS id_a, b.passenger_id AS id_b,
           a.last_folded AS last_a, b.last_folded AS last_b,
           array_to_string(list_distinct(regexp_extract_all(last_a || last_b, '[^[:ascii:]]')), '')
               AS wide
    FROM named_passengers a JOIN named_passengers b USING (born, first_folded)
    WHERE a.passenger_seq < b.passenger_seq AND a.passenger_id <> b.passenger_id
)
SELECT seq_a, seq_b, id_a, id_b,
       levenshtein(translate(last_a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                   translate(last_b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS edit_distance
FROM pairs
WHERE edit_distance <= 1
