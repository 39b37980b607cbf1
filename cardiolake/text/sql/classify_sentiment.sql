SELECT text_id, predicted, confidence
FROM {{classified_texts}}
WHERE sentiment IS NULL
