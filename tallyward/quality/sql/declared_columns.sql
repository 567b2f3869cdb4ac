-- The columns of the raw tables, with their place, type and greatest length.
SELECT * FROM (
    VALUES
        ('patients', 1, 'patient_id', 'bigint', NULL),
        ('patients', 2, 'first_name', 'string', 255),
        ('patients', 3, 'last_name', 'string', 255),
        ('patients', 4, 'date_of_birth', 'date', NULL),
        ('patients', 5, 'gender', 'string', 50),
        ('patients', 6, 'city', 'string', 255),
        ('patients', 7, 'insurance_type', 'string', 100),
        ('patients', 8, 'referral_source', 'string', 100),
        ('patients', 9, 'intake_date', 'date', NULL),
        ('patients', 10, 'discharge_date', 'date', NULL),
        ('patients', 11, 'discharge_reason', 'string', 100),
        ('providers', 1, 'provider_id', 'bigint', NULL),
        ('providers', 2, 'first_name', 'string', 255),
        ('providers', 3, 'last_name', 'string', 255),
        ('providers', 4, 'role', 'string', 100),
        ('providers', 5, 'specialty', 'string', 255),
        ('providers', 6, 'department', 'string', 100),
        ('providers', 7, 'hire_date', 'date', NULL),
        ('encounters', 1, 'encounter_id', 'bigint', NULL),
        ('encounters', 2, 'patient_id', 'bigint', NULL),
        ('encounters', 3, 'provider_id', 'bigint', NULL),
        ('encounters', 4, 'visit_date', 'date', NULL),
        ('encounters', 5, 'visit_type', 'string', 100),
        ('encounters', 6, 'department', 'string', 100),
        ('encounters', 7, 'duration_minutes', 'int', NULL),
        ('encounters', 8, 'show_status', 'string', 50),
        ('diagnoses', 1, 'patient_id', 'bigint', NULL),
        ('diagnoses', 2, 'icd_code', 'string', 20),
        ('billing', 1, 'billing_id', 'bigint', NULL),
        ('billing', 2, 'encounter_id', 'bigint', NULL),
        ('billing', 3, 'insurance_type', 'string', 100),
        ('billing', 4, 'amount_billed', 'decimal', NULL),
        ('billing', 5, 'amount_paid', 'decimal', NULL),
        ('billing', 6, 'payment_status', 'string', 50)
) AS declared (table_name, place, column_name, kind, max_length)
