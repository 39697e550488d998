-- Each request of "asked" with each rule of "rules" that applies to it, in any mode.
SELECT a.request_id, r.rule_id, r.rule_type, r.enforced, r.weight, r.instruction_id,
       r.requires_approval, r.requires_anonymization,
       CASE r.rule_type WHEN 'permitted_use' THEN 'allow' WHEN 'transfer' THEN r.effect
            ELSE 'deny' END AS effect
FROM asked a
JOIN rules r ON r.full_table_name = a.tbl
WHERE r.rule_type IN ('permitted_use', 'prohibited_use') AND list_contains(r.uses, a.purpose_asked)
   OR r.rule_type = 'ai_governance' AND r.bans_training AND a.training
   OR r.rule_type = 'transfer' AND r.effect IN ('deny', 'conditional')
      AND a.op = 'export' AND r.covers_export
      AND list_contains(r.to_systems, a.to_system)
      AND list_contains(r.to_places, a.to_place)
      AND list_contains(r.from_places, a.from_place)
