-- The words and the start of the evidence id that go with each reason.
SELECT *, 'ev-' || sha256(reason_codes)[:8] || '-' AS evidence_prefix
FROM (VALUES
    ('TABLE_NOT_FOUND',
     'The request names no governed table.',
     'Give the table''s full name, or have the table added to the catalogue.',
     '', ''),
    ('CONTEXT_REQUIRED',
     'An export can''t be judged without its whole route.',
     'Ask again with the destination system and both jurisdictions.',
     '', ''),
    ('NO_MATCHING_RULE',
     'No rule on the table covers this purpose.',
     'Ask the table''s owner for a ruling on this purpose.',
     '', ''),
    ('AI_TRAINING_BLOCKED',
     'The data may not be used to train models.',
     'Train on a data set that is cleared for it.',
     '', ''),
    ('PROHIBITED_USE',
     'A rule on the table prohibits this purpose.',
     'Stop, or use data whose rules permit this purpose.',
     '', ''),
    ('PROHIBITED_USE,PII_SELECTED_FOR_MARKETING',
     'The statement selects personal data for a prohibited marketing purpose.',
     'Do not run the statement. Build the audience from data cleared for marketing.',
     '', ''),
    ('TRANSFER_DENIED',
     'A transfer rule forbids this route.',
     'Do not send the data. Choose a route that the transfer rules accept.',
     '', ''),
    ('TRANSFER_CONDITIONAL',
     'A transfer rule accepts this route under conditions.',
     'Meet the required controls, then export.',
     'Send the data over the requested route only.',
     'Keep the destination, both jurisdictions and the evidence id on record.'),
    ('TRANSFER_DEFAULT',
     'The table''s transfers are restricted and no rule covers this route.',
     'Have the route reviewed before exporting.',
     'Get the owner''s approval for the unlisted route.',
     'Keep the destination, both jurisdictions and the evidence id on record.'),
    ('PII_MINIMIZATION_REQUIRED,MASKING_REQUIRED',
     'The request reaches columns that are masked for this role.',
     'Leave the masked columns out, or read them from the masked table.',
     'Use as few personal columns as possible and mask those that remain.',
     'Keep the evidence id with everything derived from the data.'),
    ('PERMITTED_USE',
     'A rule on the table permits this purpose.',
     'Proceed and record the evidence ID with the workflow.',
     '', ''),
    ('NO_RESTRICTED_COLUMNS_SELECTED',
     'The statement selects no masked column.',
     'Proceed and record the evidence ID with the workflow.',
     '', '')
) wording(reason_codes, rationale, next_step, controls, obligations)
