SELECT company_id, disabled, enabled, whatsapp_number, voip_number, contract_ref, contract_id
FROM company
