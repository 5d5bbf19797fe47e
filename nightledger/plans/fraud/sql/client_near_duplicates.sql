-- DuckDB counts edits in bytes, so the letters of each pair are first spelled with one byte each.
WITH people AS (
    SELECT client_id, date_of_birth, passport_num,
        replace(lower(concat(last_name, first_name, patronymic)), ' ', '') AS name
    FROM dim_clients
),
pairs AS (
    SELECT a.client_id AS client_a, b.client_id AS client_b,
        string_split(a.name, '') AS letters_a, string_split(b.name, '') AS letters_b,
        list_sort(list_distinct(letters_a || letters_b)) AS alphabet,
        coalesce(a.passport_num = b.passport_num, false) AS same_passport
    FROM people a
    JOIN people b ON a.date_of_birth = b.date_of_birth AND a.client_id < b.client_id
    WHERE a.name <> '' AND b.name <> ''
)
SELECT client_a, client_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
    )::INTEGER AS distance,
    same_passport
FROM pairs
WHERE distance <= 2
