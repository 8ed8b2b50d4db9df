-- People whose classes span under three days.
-- uses: training_spans, class_summary
SELECT training_spans.*, training_complete, 'CEA completado en ' || span_days || ' días' AS detail
FROM training_spans JOIN class_summary USING (subject_id) WHERE span_days < 3
