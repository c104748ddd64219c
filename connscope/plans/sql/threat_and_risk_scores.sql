-- Threat level, risk score and severity of every record.
SELECT rec_id, threat_level, risk_score, attack_severity FROM cleaned_data
