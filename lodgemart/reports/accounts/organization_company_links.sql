SELECT id_organization, position, company_id, organization_name,
    EXISTS (FROM companies WHERE companies.company_id = listing.company_id) AS known
FROM listing
