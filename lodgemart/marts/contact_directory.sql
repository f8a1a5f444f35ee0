SELECT company.company_id,
    whatsapp_number AS whatsappNumber,
    voip_number AS voipNumber,
    organization_name AS flowName
FROM company
LEFT JOIN listing ON listed_id = company.company_id AND status = 'active'
WHERE enabled
