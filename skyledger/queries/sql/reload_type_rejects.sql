SELECT * FROM $rejected_fields
